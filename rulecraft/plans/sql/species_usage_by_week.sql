-- Species share of teams per format and UTC week (Monday) of play.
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
weekly AS (SELECT format, CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS week, s FROM sets),
totals AS (SELECT format, week, count(*) AS all_teams FROM weekly GROUP BY ALL),
counts AS (SELECT format, week, sp AS species, count(*) AS teams
           FROM (SELECT format, week, unnest(s) AS sp FROM weekly) GROUP BY ALL)
SELECT c.format, c.week, c.species, c.teams, c.teams / t.all_teams AS usage
FROM counts c JOIN totals t USING (format, week)
