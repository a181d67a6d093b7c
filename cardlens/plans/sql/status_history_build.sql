-- TCG and OCG list rows of fetched lists with a restricted status.
SELECT l.* FROM status_lists l
WHERE l.format IN ('TCG', 'OCG') AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
  AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)
