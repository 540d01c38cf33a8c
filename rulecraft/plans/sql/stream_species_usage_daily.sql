-- Teams holding each species per UTC day of play, over the whole log stream.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
sides AS (SELECT log_id, played_at, p1team AS team FROM logs WHERE p1team IS NOT NULL
          UNION ALL SELECT log_id, played_at, p2team FROM logs WHERE p2team IS NOT NULL),
sets AS (SELECT log_id, played_at, list_sort(list_distinct(list_transform(team, lambda m: m.species))) AS s FROM sides)
SELECT CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS day, sp AS species, count(*) AS teams
FROM (SELECT played_at, unnest(s) AS sp FROM sets) GROUP BY ALL
