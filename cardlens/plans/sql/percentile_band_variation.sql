-- Per pull with two prices and per inclusive linear-percentile band: count, mean, std, cv.
WITH daily AS (
  SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
q AS (
  SELECT time_pulled, quantile_cont(price, [0.0, 0.5, 0.8, 0.95, 0.99, 1.0]) AS e
  FROM daily WHERE price IS NOT NULL GROUP BY time_pulled HAVING count(*) >= 2),
bands AS (
  SELECT * FROM (VALUES (0, 50, 1, 2), (50, 80, 2, 3), (80, 95, 3, 4), (95, 99, 4, 5), (99, 100, 5, 6))
    AS b(band_low_pct, band_high_pct, lo_i, hi_i)),
qb AS (SELECT q.time_pulled, b.band_low_pct, b.band_high_pct, q.e[b.lo_i] AS lo, q.e[b.hi_i] AS hi
       FROM q CROSS JOIN bands b),
s AS (
  SELECT qb.time_pulled, qb.band_low_pct, any_value(qb.band_high_pct) AS band_high_pct, any_value(qb.lo) AS lo,
         any_value(qb.hi) AS hi, count(d.price) AS count, avg(d.price) AS mean, stddev_samp(d.price) AS std
  FROM qb LEFT JOIN daily d ON d.time_pulled = qb.time_pulled AND d.price BETWEEN qb.lo AND qb.hi
  GROUP BY qb.time_pulled, qb.band_low_pct)
SELECT time_pulled, band_low_pct, band_high_pct, lo, hi, count, mean, std,
       CASE WHEN mean = 0 OR std IS NULL THEN NULL ELSE std / mean END AS cv
FROM s
