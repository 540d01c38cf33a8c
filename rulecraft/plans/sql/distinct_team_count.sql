-- Teams, distinct species sets, and the size of the most repeated set.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
sides AS (
    SELECT log_id, 'p1' AS side, p1 AS player, format, played_at, p1team AS team FROM logs WHERE p1team IS NOT NULL
    UNION ALL
    SELECT log_id, 'p2' AS side, p2 AS player, format, played_at, p2team AS team FROM logs WHERE p2team IS NOT NULL
),
sets AS (
    SELECT log_id, side, player, format, played_at,
           list_sort(list_distinct(list_transform(team, lambda m: m.species))) AS s
    FROM sides
),
per_set AS (SELECT s, count(*) AS n FROM sets GROUP BY s)
SELECT CAST(sum(n) AS BIGINT) AS teams, count(*) AS distinct_teams, max(n) AS top_team_count FROM per_set
