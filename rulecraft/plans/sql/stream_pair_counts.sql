-- Team counts of every species pair a < b and of every single species (b null).
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
sides AS (SELECT log_id, 'p1' AS side, p1team AS team FROM logs WHERE p1team IS NOT NULL
          UNION ALL SELECT log_id, 'p2', p2team FROM logs WHERE p2team IS NOT NULL),
sets AS (SELECT log_id, side, list_distinct(list_transform(team, lambda m: m.species)) AS s FROM sides),
ex AS (SELECT log_id, side, unnest(s) AS sp FROM sets)
SELECT a.sp AS a, b.sp AS b, count(*) AS together
FROM ex a JOIN ex b ON a.log_id = b.log_id AND a.side = b.side AND a.sp < b.sp
GROUP BY ALL
UNION ALL
SELECT sp AS a, NULL AS b, count(*) AS together FROM ex GROUP BY sp
