-- Per TCG history name: entries at each restricted status, zero-filled.
SELECT l.card_name, count(*) FILTER (WHERE status = 'Forbidden') AS num_forbidden,
       count(*) FILTER (WHERE status = 'Limited') AS num_limited,
       count(*) FILTER (WHERE status = 'Semi-Limited') AS num_semi_limited
FROM status_lists l
WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
  AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)
GROUP BY l.card_name
