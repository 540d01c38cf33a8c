-- One sorted species basket per team sheet, with its entry count.
SELECT sheet_id, list_sort(list_distinct(list(species))) AS items, count(*) AS entries
FROM sheet_entries GROUP BY sheet_id
