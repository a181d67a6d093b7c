-- Resolved step-0 answers split into raw category and justification, with the repaired category.
WITH u AS (
  SELECT item_id, run, model, response,
         coalesce(list_position(['hosted-alpha', 'hosted-beta', 'hosted-gamma', 'local-small'], model), 5) AS rk
  FROM model_responses WHERE step = 0 AND response IS NOT NULL AND response <> '' AND contains(response, chr(10))),
c AS (SELECT item_id, run, arg_min_null(model, (rk, model, response)) AS model,
             arg_min_null(response, (rk, model, response)) AS response FROM u GROUP BY item_id, run),
l AS (SELECT *, string_split(response, chr(10)) AS lines FROM c),
p AS (
  SELECT item_id, run, model,
         regexp_replace(replace(lines[1], 'Category:', ''), '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g') AS raw_category,
         regexp_replace(array_to_string(list_transform(lines[2:], lambda x: regexp_replace(replace(x, 'Justification:', ''),
                        '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g')), ' '),
                        '^[\s\x{0085}\x{00A0}]+|[\s\x{0085}\x{00A0}]+$', '', 'g') AS justification
  FROM l),
r AS (SELECT *, coalesce(nullif(regexp_extract(raw_category, 'Category:\s*(\w+)', 1), ''),
                         nullif(regexp_extract(justification, 'Category:\s*(\w+)', 1), ''), raw_category) AS m FROM p)
SELECT item_id, run, model, raw_category,
       CASE WHEN m IS NULL THEN NULL
            WHEN (CASE WHEN m = 'Board' THEN 'Board Breaker' ELSE m END) IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None')
            THEN (CASE WHEN m = 'Board' THEN 'Board Breaker' ELSE m END) ELSE 'None' END AS category,
       justification
FROM r
