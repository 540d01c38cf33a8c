-- Blocks without exactly six member lines, or with member lines lacking a colon.
WITH split AS (
    SELECT paste_id, string_split(replace(body, chr(13), ''), chr(10)) AS ls FROM team_pastes
),
numbered AS (SELECT paste_id, generate_subscripts(ls, 1) AS ln, ls FROM split),
lines AS (SELECT paste_id, ln, ls[ln] AS line FROM numbered),
flagged AS (
    SELECT *, CASE WHEN line <> '' AND coalesce(lag(line) OVER (PARTITION BY paste_id ORDER BY ln), '') = ''
                   THEN 1 ELSE 0 END AS starts
    FROM lines
),
blocked AS (
    SELECT paste_id, ln, line,
           CAST(sum(starts) OVER (PARTITION BY paste_id ORDER BY ln) AS INTEGER) AS block
    FROM flagged
),
positioned AS (
    SELECT paste_id, block, line,
           CAST(ln - min(ln) OVER (PARTITION BY paste_id, block) + 1 AS INTEGER) AS pos,
           CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) ELSE line END AS name
    FROM blocked WHERE line <> ''
),
per_block AS (
    SELECT paste_id, block,
           CAST(count(*) FILTER (WHERE pos >= 2) AS INTEGER) AS member_lines,
           CAST(count(*) FILTER (WHERE pos BETWEEN 2 AND 7 AND strpos(line, ':') = 0) AS INTEGER) AS no_colon
    FROM positioned GROUP BY paste_id, block
)
SELECT paste_id, block, member_lines, no_colon,
       CASE WHEN member_lines < 6 THEN 'short' WHEN member_lines > 6 THEN 'long' ELSE 'no_colon' END AS problem
FROM per_block WHERE member_lines <> 6 OR no_colon > 0
