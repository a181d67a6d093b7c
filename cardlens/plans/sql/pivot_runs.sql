-- Least repaired label and justification of runs one to three per card.
WITH m AS (
  SELECT card_id, run, justification,
         coalesce(nullif(regexp_extract(category, 'Category:\s*(\w+)', 1), ''),
                  nullif(regexp_extract(justification, 'Category:\s*(\w+)', 1), ''), category) AS raw_label
  FROM label_log WHERE card_id IS NOT NULL AND run IS NOT NULL),
l AS (SELECT *, CASE WHEN raw_label IS NULL THEN NULL
                     WHEN b IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None') THEN b ELSE 'None' END AS label
      FROM (SELECT *, CASE WHEN raw_label = 'Board' THEN 'Board Breaker' ELSE raw_label END AS b FROM m))
SELECT card_id, min(label) FILTER (WHERE run = 1) AS category_1, min(justification) FILTER (WHERE run = 1) AS justification_1,
       min(label) FILTER (WHERE run = 2) AS category_2, min(justification) FILTER (WHERE run = 2) AS justification_2,
       min(label) FILTER (WHERE run = 3) AS category_3, min(justification) FILTER (WHERE run = 3) AS justification_3
FROM l GROUP BY card_id
