-- Per pull: statistics of prices above the nearest-rank p99.1 and a half-std band.
WITH daily AS (
  SELECT id, time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
v AS (
  SELECT time_pulled, price, row_number() OVER (PARTITION BY time_pulled ORDER BY price) - 1 AS i,
         count(*) OVER (PARTITION BY time_pulled) AS n
  FROM daily WHERE price IS NOT NULL),
t AS (SELECT time_pulled, max(price) FILTER (WHERE i = floor((n - 1) * 0.991 + 0.5)) AS thr FROM v GROUP BY 1),
tail AS (SELECT d.time_pulled, d.price FROM daily d JOIN t USING (time_pulled) WHERE d.price > t.thr)
SELECT time_pulled, count(*) AS count, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       max(price) AS max, avg(price) - 0.5 * stddev_samp(price) AS band_low,
       avg(price) + 0.5 * stddev_samp(price) AS band_high
FROM tail GROUP BY time_pulled
