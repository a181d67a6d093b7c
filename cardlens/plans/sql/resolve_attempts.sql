-- First usable step-0 answer per item and run in model fallback order.
WITH u AS (
  SELECT item_id, run, model, response,
         coalesce(list_position(['hosted-alpha', 'hosted-beta', 'hosted-gamma', 'local-small'], model), 5) AS rk
  FROM model_responses
  WHERE step = 0 AND response IS NOT NULL AND response <> '' AND contains(response, chr(10)))
SELECT item_id, run, arg_min_null(model, (rk, model, response)) AS model,
       arg_min_null(response, (rk, model, response)) AS response
FROM u GROUP BY item_id, run
