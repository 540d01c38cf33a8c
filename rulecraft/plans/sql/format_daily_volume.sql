-- Matches per format and UTC day of play, late arrivals and distinct players.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
d AS (SELECT format, CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS day, p1, p2,
             ingested_at - played_at >= INTERVAL 24 HOURS AS late FROM logs),
players AS (SELECT format, day, count(DISTINCT p) AS players
            FROM (SELECT format, day, unnest([p1, p2]) AS p FROM d) GROUP BY ALL)
SELECT format, day, count(*) AS logs, CAST(sum(CAST(late AS BIGINT)) AS BIGINT) AS late, any_value(p.players) AS players
FROM d JOIN players p USING (format, day)
GROUP BY format, day
