-- The ability values of each species (null kept as its own value) and their shares.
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
slots AS (SELECT log_id, side, team, generate_subscripts(team, 1) AS i FROM sides),
members AS (SELECT team[i].species AS species, team[i].item AS item, team[i].ability AS ability,
                   team[i].moves AS moves, team[i].evs AS evs FROM slots),
m AS (SELECT * FROM members WHERE species IS NOT NULL),
totals AS (SELECT species, count(*) AS all_members FROM m GROUP BY species),
counts AS (SELECT species, ability, count(*) AS members FROM m GROUP BY ALL)
SELECT c.species, c.ability, c.members, c.members / t.all_members AS share FROM counts c JOIN totals t USING (species)
