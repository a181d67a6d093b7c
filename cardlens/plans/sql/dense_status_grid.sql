-- Every TCG history name at every list date; unlisted cells are Not Banned.
WITH h AS (
  SELECT l.* FROM status_lists l
  WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
    AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)),
cal AS (SELECT DISTINCT date FROM h),
names AS (SELECT DISTINCT card_name FROM h)
SELECT n.card_name, c.date, coalesce(min(h.status), 'Not Banned') AS status
FROM names n CROSS JOIN cal c LEFT JOIN h ON h.card_name = n.card_name AND h.date = c.date
GROUP BY n.card_name, c.date
