-- Rows, null names and multi-name cards before and after giving rows their card's latest name.
WITH latest AS (
  SELECT id, arg_max_null(name, (time_pulled, name)) AS canonical FROM price_panel WHERE name IS NOT NULL GROUP BY id),
after AS (SELECT p.id, l.canonical AS name FROM price_panel p LEFT JOIN latest l USING (id)),
m AS (
  SELECT 'before' AS state, id, name FROM price_panel
  UNION ALL SELECT 'after', id, name FROM after),
c AS (SELECT state, id, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(DISTINCT name) AS names
      FROM m GROUP BY state, id)
SELECT state, sum(rows)::BIGINT AS rows, sum(nulls)::BIGINT AS null_names,
       count(*) FILTER (WHERE names > 1) AS renamed_cards
FROM c GROUP BY state
