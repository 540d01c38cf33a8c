-- For each species, its ten most frequent teammates.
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
exploded AS (SELECT log_id, side, unnest(s) AS sp FROM sets),
pairs AS (SELECT a.sp AS species, b.sp AS mate, count(*) AS together
          FROM exploded a JOIN exploded b ON a.log_id = b.log_id AND a.side = b.side AND a.sp <> b.sp GROUP BY ALL),
holding AS (SELECT sp AS species, count(*) AS teams FROM exploded GROUP BY sp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY species ORDER BY together DESC, mate) AS rank FROM pairs)
SELECT r.species, CAST(r.rank AS INTEGER) AS rank, r.mate, r.together, r.together / h.teams AS share
FROM ranked r JOIN holding h USING (species) WHERE r.rank <= 10
