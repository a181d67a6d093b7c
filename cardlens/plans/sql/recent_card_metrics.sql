-- Watch metrics over the last four pulls of the whole table, prices above 0.5, three points.
WITH daily AS (
  SELECT id, time_pulled, min(name) AS name, max(tcgplayer_price) AS price
  FROM price_panel GROUP BY id, time_pulled),
recent AS (
  SELECT DISTINCT time_pulled FROM price_panel ORDER BY time_pulled DESC LIMIT 4),
kept AS (
  SELECT d.* FROM daily d JOIN recent r USING (time_pulled)
  WHERE d.price IS NOT NULL AND d.price > 0.5),
ret AS (
  SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS r
  FROM kept WINDOW w AS (PARTITION BY id ORDER BY time_pulled))
SELECT id, arg_min_null(name, time_pulled) AS name, arg_max_null(price, time_pulled) AS current_price,
       stddev_samp(r) AS volatility,
       (arg_max_null(price, time_pulled) - arg_min_null(price, time_pulled)) / arg_min_null(price, time_pulled) AS momentum,
       max(abs(r)) AS max_move, count(*) AS points
FROM ret GROUP BY id HAVING count(*) >= 3
