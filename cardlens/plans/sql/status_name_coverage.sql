-- Distinct TCG history names, how many match no catalog name, and whether all are present.
WITH h AS (
  SELECT DISTINCT l.card_name FROM status_lists l
  WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
    AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date))
SELECT count(*) AS history_names,
       count(*) FILTER (WHERE card_name NOT IN (SELECT name FROM card_feed WHERE name IS NOT NULL)) AS missing,
       count(*) FILTER (WHERE card_name NOT IN (SELECT name FROM card_feed WHERE name IS NOT NULL)) = 0 AS all_present
FROM h
