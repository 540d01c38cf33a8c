-- Each species' share of paste blocks against its share of logged teams.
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
total AS (SELECT count(*) AS t FROM sets),
counts AS (SELECT sp AS species, count(*) AS teams FROM (SELECT unnest(s) AS sp FROM sets) GROUP BY sp),
split AS (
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
parsed AS (
    SELECT paste_id, block,
           coalesce(list(name ORDER BY pos) FILTER (WHERE pos BETWEEN 2 AND 7), []) AS items,
           CAST(count(*) FILTER (WHERE pos BETWEEN 2 AND 7) AS INTEGER) AS members
    FROM positioned GROUP BY paste_id, block
),
paste AS (SELECT sp AS species, count(*) / (SELECT count(*) FROM parsed) AS paste_share
          FROM (SELECT unnest(list_distinct(items)) AS sp FROM parsed) GROUP BY sp),
ladder AS (SELECT species, teams / (SELECT t FROM total) AS log_share FROM counts)
SELECT coalesce(p.species, l.species) AS species, coalesce(p.paste_share, 0.0) AS paste_share,
       coalesce(l.log_share, 0.0) AS log_share,
       coalesce(p.paste_share, 0.0) - coalesce(l.log_share, 0.0) AS difference
FROM paste p FULL OUTER JOIN ladder l ON p.species = l.species
