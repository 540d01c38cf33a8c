-- Distinct member names numbered by first appearance (paste, block, line).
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
members AS (SELECT paste_id, block, pos, name FROM positioned WHERE pos BETWEEN 2 AND 7),
firsts AS (SELECT name, arg_min(paste_id, (paste_id, block, pos)) AS first_paste_id,
                  arg_min(block, (paste_id, block, pos)) AS first_block,
                  min((paste_id, block, pos)) AS first_at FROM members GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY first_at) - 1 AS BIGINT) AS item_id, name AS item, first_paste_id, first_block
FROM firsts
