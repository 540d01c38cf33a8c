-- The move vocabulary file as (id, name), the last line winning for a repeated name.
WITH vocab AS (
    SELECT tag, arg_max(id, line_no) AS tag_id FROM (
        SELECT line_no, CAST(substr(line, 1, strpos(line, ' ') - 1) AS BIGINT) AS id,
               regexp_replace(substr(line, strpos(line, ' ') + 1), '\r$', '') AS tag
        FROM move_lines)
    GROUP BY tag
)
SELECT tag_id, tag FROM vocab
