-- Moves used in logs that the vocabulary file lacks, with usage and first play.
WITH vocab AS (
    SELECT tag, arg_max(id, line_no) AS tag_id FROM (
        SELECT line_no, CAST(substr(line, 1, strpos(line, ' ') - 1) AS BIGINT) AS id,
               regexp_replace(substr(line, strpos(line, ' ') + 1), '\r$', '') AS tag
        FROM move_lines)
    GROUP BY tag
),
logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
sides AS (SELECT log_id, played_at, p1team AS team FROM logs WHERE p1team IS NOT NULL
          UNION ALL SELECT log_id, played_at, p2team FROM logs WHERE p2team IS NOT NULL),
members AS (SELECT log_id, played_at, unnest(team) AS m FROM sides),
used AS (SELECT log_id, played_at, unnest(list_distinct(m.moves)) AS move FROM members WHERE m.moves IS NOT NULL)
SELECT move, count(DISTINCT log_id) AS log_count, count(*) AS member_count, min(played_at) AS first_played_at
FROM used WHERE move NOT IN (SELECT tag FROM vocab) GROUP BY move
