-- Each request's picks: split at commas, trimmed, empties and later repeats dropped.
WITH parts AS (
    SELECT session_id,
           coalesce(list_filter(list_transform(string_split(picks, ','), lambda x: trim(x, ' ')), lambda x: x <> ''), [])
               AS parts
    FROM draft_requests
),
drafts AS (SELECT session_id, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS items FROM parts)
SELECT session_id, items, CAST(len(items) AS INTEGER) AS size FROM drafts
