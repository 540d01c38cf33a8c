-- Species rules mined from team sheets (support >= 0.002), ranked per antecedent.
WITH baskets AS (SELECT sheet_id, list_sort(list_distinct(list(species))) AS s FROM sheet_entries GROUP BY sheet_id),
total AS (SELECT count(*) AS n FROM baskets),
subsets AS (
    SELECT list_filter(s, lambda x, i: (m >> (i - 1)) & 1 = 1) AS items
    FROM (SELECT s, unnest(generate_series(1, (1 << len(s)) - 1)) AS m FROM baskets WHERE len(s) >= 1)
),
itemsets AS (
    SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS freq FROM subsets GROUP BY items
    HAVING count(*) * 500 >= (SELECT n FROM total)
),
splits AS (
    SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS antecedents,
           list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 0) AS consequents, freq
    FROM (SELECT items, freq, unnest(generate_series(1, (1 << size) - 2)) AS m FROM itemsets WHERE size >= 2)
),
rules AS (
    SELECT r.antecedents, r.consequents, r.freq, CAST(r.freq AS DOUBLE) / t.n AS support,
           CAST(r.freq AS DOUBLE) / a.freq AS confidence,
           (CAST(r.freq AS DOUBLE) * t.n) / (CAST(a.freq AS DOUBLE) * c.freq) AS lift
    FROM splits r JOIN itemsets a ON a.items = r.antecedents JOIN itemsets c ON c.items = r.consequents, total t
)
SELECT antecedents, consequents, freq, support, confidence, lift,
       row_number() OVER (PARTITION BY antecedents
                          ORDER BY confidence DESC, lift DESC, len(consequents), consequents) AS rank
FROM rules
