-- Logs present on more than one row, with their copy counts.
SELECT log_id, count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM match_logs GROUP BY log_id HAVING count(*) > 1
