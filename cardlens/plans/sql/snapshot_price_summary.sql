-- Per pull: nearest-rank p99.1, p95 and median (index floor((n-1)q + 0.5)), mean and count.
WITH daily AS (
  SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
v AS (
  SELECT time_pulled, price,
         row_number() OVER (PARTITION BY time_pulled ORDER BY price) - 1 AS i,
         count(*) OVER (PARTITION BY time_pulled) AS n
  FROM daily WHERE price IS NOT NULL)
SELECT time_pulled,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.991 + 0.5)) AS p991,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.95 + 0.5)) AS p95,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.5 + 0.5)) AS median,
       avg(price) AS mean, count(*) AS count
FROM v GROUP BY time_pulled
