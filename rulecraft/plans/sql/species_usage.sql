-- Share of teams holding each species, with a dense rank by team count.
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
counts AS (SELECT sp AS species, count(*) AS teams FROM (SELECT unnest(s) AS sp FROM sets) GROUP BY sp)
SELECT species, teams, teams / (SELECT t FROM total) AS usage,
       dense_rank() OVER (ORDER BY teams DESC) AS rank
FROM counts
