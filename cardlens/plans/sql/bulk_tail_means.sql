-- Per pull with two prices: linear p99, mean at or below it and mean above it.
WITH daily AS (
  SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
q AS (
  SELECT time_pulled, quantile_cont(price, 0.99) AS p99 FROM daily WHERE price IS NOT NULL
  GROUP BY time_pulled HAVING count(*) >= 2)
SELECT time_pulled, any_value(p99) AS p99,
       avg(price) FILTER (WHERE price <= p99) AS bulk_mean,
       avg(price) FILTER (WHERE price > p99) AS tail_mean
FROM daily JOIN q USING (time_pulled) WHERE price IS NOT NULL
GROUP BY time_pulled
