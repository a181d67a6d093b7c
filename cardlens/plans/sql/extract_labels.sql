-- Raw category and justification of each chosen labelling answer.
WITH u AS (
  SELECT item_id, run, model, response,
         coalesce(list_position(['hosted-alpha', 'hosted-beta', 'hosted-gamma', 'local-small'], model), 5) AS rk
  FROM model_responses WHERE step = 0 AND response IS NOT NULL AND response <> '' AND contains(response, chr(10))),
c AS (SELECT item_id, run, arg_min_null(model, (rk, model, response)) AS model, arg_min_null(response, (rk, model, response)) AS response
      FROM u GROUP BY item_id, run),
l AS (SELECT *, string_split(response, chr(10)) AS lines FROM c)
SELECT item_id, run, model,
       regexp_replace(replace(lines[1], 'Category:', ''), '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g') AS category,
       regexp_replace(array_to_string(list_transform(lines[2:], lambda x: regexp_replace(replace(x, 'Justification:', ''),
                      '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g')), ' '),
                      '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g') AS justification
FROM l
