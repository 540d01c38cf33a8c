-- Species teams seen on two or more teams, with distinct players and first play.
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
)
SELECT s AS items, count(*) AS teams, count(DISTINCT player) AS players, min(played_at) AS first_played_at
FROM sets WHERE len(s) >= 1 GROUP BY s HAVING count(*) >= 2
