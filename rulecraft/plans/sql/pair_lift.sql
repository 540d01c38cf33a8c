-- Lift of every species pair sharing at least 50 teams.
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
total AS (SELECT count(*) AS t FROM sets),
exploded AS (SELECT log_id, side, unnest(s) AS sp FROM sets),
pairs AS (SELECT a.sp AS a, b.sp AS b, count(*) AS together
          FROM exploded a JOIN exploded b ON a.log_id = b.log_id AND a.side = b.side AND a.sp < b.sp GROUP BY ALL),
holding AS (SELECT sp, count(*) AS teams FROM exploded GROUP BY sp)
SELECT p.a, p.b, p.together,
       CAST(p.together AS DOUBLE) * (SELECT t FROM total) / (CAST(ha.teams AS DOUBLE) * hb.teams) AS lift
FROM pairs p JOIN holding ha ON ha.sp = p.a JOIN holding hb ON hb.sp = p.b
WHERE p.together >= 50
