-- Each sheet slot's latest entry (greatest submitted_at, then entry_id).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id, slot ORDER BY submitted_at DESC, entry_id DESC) AS rn,
           count(*) OVER (PARTITION BY sheet_id, slot) AS versions
    FROM sheet_entries
)
SELECT sheet_id, slot, entry_id, species, item, versions FROM ranked WHERE rn = 1
