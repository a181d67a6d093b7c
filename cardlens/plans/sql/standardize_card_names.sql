-- Per card: its most recent non-null name (greatest on a tie) and the rows it changes.
WITH latest AS (
  SELECT id, arg_max_null(name, (time_pulled, name)) AS canonical
  FROM price_panel WHERE name IS NOT NULL GROUP BY id)
SELECT p.id, any_value(l.canonical) AS name,
       count(*) FILTER (WHERE p.name IS NULL OR l.canonical IS NULL OR p.name <> l.canonical) AS rows_changed
FROM price_panel p LEFT JOIN latest l USING (id)
GROUP BY p.id
