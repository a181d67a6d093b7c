-- Card prices strictly above their pull's nearest-rank 99.1st percentile.
WITH daily AS (
  SELECT id, time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
v AS (
  SELECT time_pulled, price,
         row_number() OVER (PARTITION BY time_pulled ORDER BY price) - 1 AS i,
         count(*) OVER (PARTITION BY time_pulled) AS n
  FROM daily WHERE price IS NOT NULL),
t AS (
  SELECT time_pulled, max(price) FILTER (WHERE i = floor((n - 1) * 0.991 + 0.5)) AS threshold
  FROM v GROUP BY time_pulled)
SELECT d.id, d.time_pulled, d.price, t.threshold
FROM daily d JOIN t USING (time_pulled) WHERE d.price > t.threshold
