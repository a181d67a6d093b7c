-- Thirty equal-width bins over the latest pull's card prices; the last bin holds the maximum.
WITH daily AS (
  SELECT max(tcgplayer_price) AS price FROM price_panel
  WHERE time_pulled = (SELECT max(time_pulled) FROM price_panel) GROUP BY id),
v AS (SELECT price FROM daily WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 30 AS w FROM v),
bins AS (SELECT unnest(range(0, CASE WHEN w = 0 THEN 1 ELSE 30 END)) AS bin FROM s),
c AS (
  SELECT b.bin, count(v.price) AS count
  FROM bins b, s LEFT JOIN v ON (s.w = 0) OR (v.price >= s.lo + b.bin * s.w AND (v.price < s.lo + (b.bin + 1) * s.w
                                              OR (b.bin = 29 AND v.price <= s.hi)))
  GROUP BY b.bin)
SELECT CAST(c.bin AS INTEGER) AS bin, s.lo + c.bin * s.w AS lower, s.lo + (c.bin + 1) * s.w AS upper, c.count,
       CASE WHEN s.w > 0 THEN c.count / (s.n * s.w) END AS density
FROM c, s
