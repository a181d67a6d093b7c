-- Gaussian kernel density of the latest pull's card prices on 200 even points, Scott's bandwidth.
WITH v AS (
  SELECT max(tcgplayer_price) AS price FROM price_panel
  WHERE time_pulled = (SELECT max(time_pulled) FROM price_panel) GROUP BY id HAVING max(tcgplayer_price) IS NOT NULL),
s AS (SELECT count(*) AS n, min(price) AS lo, max(price) AS hi, stddev_samp(price) AS sd FROM v),
b AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(range(0, 200)) AS point, n, lo, hi, h FROM b),
x AS (SELECT point, lo + point * (hi - lo) / 199 AS x, n, h FROM g)
SELECT CAST(point AS INTEGER) AS point, any_value(x.x) AS x,
       sum(exp(-((x.x - v.price) / x.h) * ((x.x - v.price) / x.h) / 2) / (x.h * sqrt(2 * pi()))) / any_value(x.n) AS density
FROM x CROSS JOIN v GROUP BY point
