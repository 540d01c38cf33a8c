-- One row per member of each non-null side, with its 0-based slot.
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
slots AS (SELECT log_id, side, played_at, team, generate_subscripts(team, 1) AS i FROM sides)
SELECT log_id, side, CAST(i - 1 AS INTEGER) AS slot, team[i].species AS species, team[i].item AS item,
       team[i].ability AS ability, team[i].moves AS moves, played_at
FROM slots
