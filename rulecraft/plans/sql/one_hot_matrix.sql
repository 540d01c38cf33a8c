-- Blocks as boolean rows over the member dictionary, columns in first-appearance order.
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
                  min((paste_id, block, pos)) AS first_at FROM members GROUP BY name),
dictionary AS (SELECT CAST(row_number() OVER (ORDER BY first_at) - 1 AS BIGINT) AS item_id, name FROM firsts),
width AS (SELECT count(*) AS w FROM dictionary),
split2 AS (
    SELECT paste_id, string_split(replace(body, chr(13), ''), chr(10)) AS ls FROM team_pastes
),
numbered2 AS (SELECT paste_id, generate_subscripts(ls, 1) AS ln, ls FROM split2),
lines2 AS (SELECT paste_id, ln, ls[ln] AS line FROM numbered2),
flagged2 AS (
    SELECT *, CASE WHEN line <> '' AND coalesce(lag(line) OVER (PARTITION BY paste_id ORDER BY ln), '') = ''
                   THEN 1 ELSE 0 END AS starts
    FROM lines2
),
blocked2 AS (
    SELECT paste_id, ln, line,
           CAST(sum(starts) OVER (PARTITION BY paste_id ORDER BY ln) AS INTEGER) AS block
    FROM flagged2
),
positioned2 AS (
    SELECT paste_id, block, line,
           CAST(ln - min(ln) OVER (PARTITION BY paste_id, block) + 1 AS INTEGER) AS pos,
           CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) ELSE line END AS name
    FROM blocked2 WHERE line <> ''
),
parsed AS (
    SELECT paste_id, block,
           coalesce(list(name ORDER BY pos) FILTER (WHERE pos BETWEEN 2 AND 7), []) AS items,
           CAST(count(*) FILTER (WHERE pos BETWEEN 2 AND 7) AS INTEGER) AS members
    FROM positioned2 GROUP BY paste_id, block
),
ids AS (
    SELECT p.paste_id, p.block, list(d.item_id) FILTER (WHERE d.item_id IS NOT NULL) AS ids
    FROM (SELECT paste_id, block, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS name FROM parsed) p
    LEFT JOIN dictionary d ON d.name = p.name
    GROUP BY p.paste_id, p.block
)
SELECT paste_id, block,
       list_transform(range(0, (SELECT w FROM width)), lambda i: list_contains(coalesce(ids, []), i)) AS flags
FROM ids
