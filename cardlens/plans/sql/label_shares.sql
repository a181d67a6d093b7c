-- Count and percentage per repaired label.
WITH m AS (
  SELECT coalesce(nullif(regexp_extract(category, 'Category:\s*(\w+)', 1), ''),
                  nullif(regexp_extract(justification, 'Category:\s*(\w+)', 1), ''), category) AS raw_label
  FROM label_log),
l AS (SELECT CASE WHEN raw_label IS NULL THEN NULL
                  WHEN b IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None') THEN b ELSE 'None' END AS label
      FROM (SELECT *, CASE WHEN raw_label = 'Board' THEN 'Board Breaker' ELSE raw_label END AS b FROM m)),
c AS (SELECT label, count(*) AS count FROM l WHERE label IS NOT NULL GROUP BY label)
SELECT label, count, round_even(100.0 * count / sum(count) OVER (), 2) AS percent FROM c
