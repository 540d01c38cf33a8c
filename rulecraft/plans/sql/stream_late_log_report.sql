-- Logs per UTC ingestion day, how many were late, and the largest delay in hours.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs)
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day, count(*) AS logs,
       count(*) FILTER (WHERE ingested_at - played_at >= INTERVAL 24 HOURS) AS late,
       max(epoch_us(ingested_at) - epoch_us(played_at)) / 3600000000.0 AS max_delay_hours
FROM logs GROUP BY ALL
