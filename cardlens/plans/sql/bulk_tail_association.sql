-- Correlation and least-squares line between per-pull bulk and tail means.
WITH daily AS (SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
q AS (SELECT time_pulled, quantile_cont(price, 0.99) AS p99 FROM daily WHERE price IS NOT NULL
      GROUP BY time_pulled HAVING count(*) >= 2),
b AS (SELECT time_pulled, avg(price) FILTER (WHERE price <= p99) AS x, avg(price) FILTER (WHERE price > p99) AS y
      FROM daily JOIN q USING (time_pulled) WHERE price IS NOT NULL GROUP BY time_pulled),
s AS (SELECT count(*) AS n, covar_samp(x, y) AS c, var_samp(x) AS vx, var_samp(y) AS vy, avg(x) AS mx, avg(y) AS my
      FROM b WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS r,
       CASE WHEN n >= 2 AND vx > 0 THEN c / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - c / vx * mx END AS intercept
FROM s
