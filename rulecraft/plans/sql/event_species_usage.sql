-- Share of each event's sheets that include each species.
WITH baskets AS (SELECT sheet_id, min(event_code) AS event_code, list_distinct(list(species)) AS s
                 FROM sheet_entries GROUP BY sheet_id),
totals AS (SELECT event_code, count(*) AS all_sheets FROM baskets GROUP BY event_code),
counts AS (SELECT event_code, sp AS species, count(*) AS sheets
           FROM (SELECT event_code, unnest(s) AS sp FROM baskets) GROUP BY ALL)
SELECT c.event_code, c.species, c.sheets, c.sheets / t.all_sheets AS usage FROM counts c JOIN totals t USING (event_code)
