-- Repaired label of every annotation row: marker in category, then justification, else category.
WITH m AS (
  SELECT card_id, run, model, category,
         coalesce(nullif(regexp_extract(category, 'Category:\s*(\w+)', 1), ''),
                  nullif(regexp_extract(justification, 'Category:\s*(\w+)', 1), ''),
                  category) AS raw_label
  FROM label_log),
e AS (SELECT *, CASE WHEN raw_label = 'Board' THEN 'Board Breaker' ELSE raw_label END AS l FROM m)
SELECT card_id, run, model, category,
       CASE WHEN l IS NULL THEN NULL
            WHEN l IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None') THEN l
            ELSE 'None' END AS label
FROM e
