-- Member baskets of every valid distinct log, members reduced to six fields.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
bad AS (
    SELECT log_id FROM logs
    WHERE len(list_filter(coalesce(p1team, []), lambda m: m.species IS NULL OR m.moves IS NULL)) > 0
       OR len(list_filter(coalesce(p2team, []), lambda m: m.species IS NULL OR m.moves IS NULL)) > 0
),
valid AS (SELECT * FROM logs WHERE log_id NOT IN (SELECT log_id FROM bad)),
sides AS (
    SELECT log_id, 'p1' AS side, p1team AS team FROM valid WHERE p1team IS NOT NULL
    UNION ALL
    SELECT log_id, 'p2' AS side, p2team AS team FROM valid WHERE p2team IS NOT NULL
)
SELECT log_id, side,
       list_transform(team, lambda m: {'species': m.species, 'item': m.item, 'ability': m.ability,
                                       'moves': m.moves, 'evs': m.evs, 'ivs': m.ivs}) AS members
FROM sides
