-- Whether runs one and two hold exactly one distinct repaired label per card.
WITH m AS (
  SELECT card_id, run,
         coalesce(nullif(regexp_extract(category, 'Category:\s*(\w+)', 1), ''),
                  nullif(regexp_extract(justification, 'Category:\s*(\w+)', 1), ''), category) AS raw_label
  FROM label_log WHERE run IN (1, 2)),
l AS (SELECT card_id, CASE WHEN raw_label IS NULL THEN NULL
                            WHEN replace_board IN ('Starter', 'Handtrap', 'Extender', 'Board Breaker', 'Garnet', 'None') THEN replace_board
                            ELSE 'None' END AS label
      FROM (SELECT *, CASE WHEN raw_label = 'Board' THEN 'Board Breaker' ELSE raw_label END AS replace_board FROM m))
SELECT card_id, count(DISTINCT label) AS labels, count(DISTINCT label) = 1 AS agree FROM l GROUP BY card_id
