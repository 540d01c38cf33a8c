-- Per player: teams brought, the species on most of them (ties by name), its count.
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
per_player AS (SELECT player, count(*) AS teams FROM sets GROUP BY player),
ps AS (SELECT player, sp, count(*) AS n FROM (SELECT player, unnest(s) AS sp FROM sets) GROUP BY ALL),
ranked AS (SELECT player, sp, n, row_number() OVER (PARTITION BY player ORDER BY n DESC, sp) AS rn FROM ps)
SELECT p.player, p.teams, r.sp AS top_species, coalesce(r.n, 0) AS top_teams
FROM per_player p LEFT JOIN ranked r ON r.player = p.player AND r.rn = 1
