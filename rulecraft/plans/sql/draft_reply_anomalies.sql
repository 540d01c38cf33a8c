-- Per replied session: repeated deliveries, numbering gaps, odd spellings, known or not.
WITH d AS (SELECT DISTINCT ON (session_id, seq) session_id, seq, decision FROM draft_replies),
rows_ AS (SELECT session_id, count(*) AS n FROM draft_replies GROUP BY session_id),
per AS (SELECT session_id, count(*) AS distinct_seq, max(seq) AS max_seq,
               count(*) FILTER (WHERE decision IS NULL OR decision NOT IN ('accept', 'reject')) AS odd
        FROM d GROUP BY session_id)
SELECT r.session_id, r.n - p.distinct_seq AS duplicates, p.max_seq, p.max_seq - p.distinct_seq AS gaps, p.odd,
       r.session_id IN (SELECT session_id FROM draft_requests) AS known
FROM rows_ r JOIN per p USING (session_id)
