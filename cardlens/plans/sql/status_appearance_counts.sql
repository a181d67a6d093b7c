-- TCG restriction-list entries per card name, successfully fetched lists only.
SELECT l.card_name, count(*) AS num_banlists
FROM status_lists l
WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
  AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)
GROUP BY l.card_name
