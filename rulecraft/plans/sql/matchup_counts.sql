-- Logs in which each ordered (species, opponent) pair met across the two sides.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs WHERE p1team IS NOT NULL AND p2team IS NOT NULL),
b AS (SELECT log_id, list_distinct(list_transform(p1team, lambda m: m.species)) AS a,
             list_distinct(list_transform(p2team, lambda m: m.species)) AS b FROM logs),
x AS (SELECT log_id, unnest(a) AS s FROM b),
y AS (SELECT log_id, unnest(b) AS o FROM b),
pairs AS (SELECT x.log_id, x.s, y.o FROM x JOIN y USING (log_id)
          UNION
          SELECT x.log_id, y.o, x.s FROM x JOIN y USING (log_id))
SELECT s AS species, o AS opponent, count(*) AS logs FROM pairs GROUP BY ALL
