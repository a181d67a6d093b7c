-- Ten greatest and ten least whole-panel changes, ties by id.
WITH daily AS (
  SELECT id, time_pulled, min(name) AS name, max(tcgplayer_price) AS price
  FROM price_panel GROUP BY id, time_pulled),
f AS (
  SELECT id, arg_min_null(name, time_pulled) AS name, arg_min_null(price, time_pulled) AS first_price,
         arg_max_null(price, time_pulled) AS last_price
  FROM daily WHERE price IS NOT NULL GROUP BY id HAVING count(*) >= 2),
c AS (SELECT *, last_price - first_price AS change FROM f),
r AS (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY change DESC, id) AS INTEGER) AS rank, * FROM c
  UNION ALL
  SELECT 'down', CAST(row_number() OVER (ORDER BY change, id) AS INTEGER), * FROM c)
SELECT direction, rank, id, name, change, first_price, last_price FROM r WHERE rank <= 10
