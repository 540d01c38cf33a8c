-- Every split of every frequent paste itemset, with the seven rule metrics.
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
parsed AS (
    SELECT paste_id, block,
           coalesce(list(name ORDER BY pos) FILTER (WHERE pos BETWEEN 2 AND 7), []) AS items,
           CAST(count(*) FILTER (WHERE pos BETWEEN 2 AND 7) AS INTEGER) AS members
    FROM positioned GROUP BY paste_id, block
),
baskets AS (SELECT paste_id, block, list_sort(list_distinct(items)) AS s FROM parsed),
total AS (SELECT count(*) AS n FROM baskets),
subsets AS (
    SELECT list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items
    FROM (SELECT s, unnest(generate_series(1, (1 << len(s)) - 1)) AS m FROM baskets WHERE len(s) >= 1)
),
itemsets AS (
    SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS freq,
           count(*) / (SELECT n FROM total) AS support
    FROM subsets GROUP BY items
    HAVING count(*) * 1000 >= (SELECT n FROM total)
),
splits AS (
    SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS antecedents,
           list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 0) AS consequents, freq
    FROM (SELECT items, freq, unnest(generate_series(1, (1 << size) - 2)) AS m FROM itemsets WHERE size >= 2)
),
rules AS (
    SELECT r.antecedents, r.consequents, r.freq,
           CAST(a.freq AS DOUBLE) / t.n AS antecedent_support,
           CAST(c.freq AS DOUBLE) / t.n AS consequent_support,
           CAST(r.freq AS DOUBLE) / t.n AS support,
           CAST(r.freq AS DOUBLE) / a.freq AS confidence,
           (CAST(r.freq AS DOUBLE) * t.n) / (CAST(a.freq AS DOUBLE) * c.freq) AS lift,
           CAST(r.freq AS DOUBLE) / t.n - (CAST(a.freq AS DOUBLE) / t.n) * (CAST(c.freq AS DOUBLE) / t.n) AS leverage,
           CASE WHEN r.freq = a.freq THEN 'Infinity'::DOUBLE
                ELSE (1.0 - CAST(c.freq AS DOUBLE) / t.n) / (1.0 - CAST(r.freq AS DOUBLE) / a.freq) END AS conviction
    FROM splits r JOIN itemsets a ON a.items = r.antecedents JOIN itemsets c ON c.items = r.consequents, total t
)
SELECT * FROM rules
