-- Each member's moves in vocabulary-id order, null with a count when any is unknown.
WITH vocab AS (
    SELECT tag, arg_max(id, line_no) AS tag_id FROM (
        SELECT line_no, CAST(substr(line, 1, strpos(line, ' ') - 1) AS BIGINT) AS id,
               regexp_replace(substr(line, strpos(line, ' ') + 1), '\r$', '') AS tag
        FROM move_lines)
    GROUP BY tag
),
logs AS (SELECT DISTINCT ON (log_id) * FROM match_logs),
sides AS (
    SELECT log_id, file_name, 'p1' AS side, p1team AS team FROM logs WHERE p1team IS NOT NULL
    UNION ALL
    SELECT log_id, file_name, 'p2' AS side, p2team AS team FROM logs WHERE p2team IS NOT NULL
),
slots AS (SELECT log_id, file_name, side, team, generate_subscripts(team, 1) AS i FROM sides),
members AS (
    SELECT log_id, file_name, side, CAST(i - 1 AS INTEGER) AS slot, team[i].species AS species,
           team[i].item AS item, team[i].ability AS ability, team[i].moves AS moves
    FROM slots
),
move_rows AS (
    SELECT m.log_id, m.side, m.slot, u.move, u.k
    FROM members m, unnest(m.moves) WITH ORDINALITY AS u(move, k)
    WHERE m.moves IS NOT NULL
),
looked_up AS (SELECT r.*, v.tag_id FROM move_rows r LEFT JOIN vocab v ON v.tag = r.move),
per_member AS (
    SELECT log_id, side, slot, list(move ORDER BY tag_id, move) AS sorted,
           CAST(count(*) FILTER (WHERE tag_id IS NULL) AS INTEGER) AS unknown,
           min(move) FILTER (WHERE tag_id IS NULL) AS first_unknown
    FROM looked_up GROUP BY log_id, side, slot
),
canon AS (
    SELECT m.*,
           CASE WHEN m.moves IS NULL THEN NULL WHEN len(m.moves) = 0 THEN 0 ELSE p.unknown END AS unknown,
           CASE WHEN m.moves IS NULL THEN NULL WHEN len(m.moves) = 0 THEN []
                WHEN p.unknown > 0 THEN NULL ELSE p.sorted END AS canonical,
           p.first_unknown
    FROM members m LEFT JOIN per_member p USING (log_id, side, slot)
),
problems AS (
    SELECT log_id, 'null_species' AS reason, CAST(NULL AS VARCHAR) AS detail, count(*) AS member_count
    FROM canon WHERE species IS NULL GROUP BY log_id
    UNION ALL
    SELECT log_id, 'null_moves', NULL, count(*) FROM canon WHERE moves IS NULL GROUP BY log_id
    UNION ALL
    SELECT log_id, 'unknown_move', min(first_unknown), count(*) FROM canon WHERE unknown > 0 GROUP BY log_id
),
kept AS (SELECT * FROM canon WHERE log_id NOT IN (SELECT log_id FROM problems)),
variants AS (
    SELECT species, item, ability, canonical AS moves, min((file_name, side, slot)) AS first, count(*) AS uses,
           arg_min(file_name, (file_name, side, slot)) AS first_file, arg_min(side, (file_name, side, slot)) AS first_side,
           arg_min(slot, (file_name, side, slot)) AS first_slot
    FROM kept GROUP BY species, item, ability, canonical
),
numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY species ORDER BY first) - 1 AS INTEGER) AS variant_id FROM variants
),
tokens AS (
    SELECT k.log_id, k.side, k.slot, n.species || '_' || CAST(n.variant_id AS VARCHAR) AS token, n.species,
           n.item, n.ability, n.moves, n.variant_id
    FROM kept k JOIN numbered n
      ON n.species = k.species AND n.item IS NOT DISTINCT FROM k.item AND n.ability IS NOT DISTINCT FROM k.ability
     AND n.moves IS NOT DISTINCT FROM k.canonical
)
SELECT log_id, side, slot, canonical AS moves, unknown FROM canon WHERE moves IS NOT NULL
