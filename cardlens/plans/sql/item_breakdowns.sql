-- Each item's answered chain steps joined in step order by a blank line.
WITH a AS (
  SELECT item_id, step, min(response) AS answer FROM model_responses
  WHERE step >= 1 AND response IS NOT NULL AND response <> '' GROUP BY item_id, step)
SELECT item_id, count(*) AS steps, string_agg(answer, chr(10) || chr(10) ORDER BY step) AS breakdown
FROM a GROUP BY item_id
