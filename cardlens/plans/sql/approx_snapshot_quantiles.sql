-- Per pull: count and nearest-rank 0.5, 0.95 and 0.991 quantiles (pulls this small are exact).
WITH daily AS (SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
v AS (SELECT time_pulled, price, row_number() OVER (PARTITION BY time_pulled ORDER BY price) - 1 AS i,
             count(*) OVER (PARTITION BY time_pulled) AS n FROM daily WHERE price IS NOT NULL)
SELECT time_pulled, count(*) AS count,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.5 + 0.5)) AS p50,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.95 + 0.5)) AS p95,
       max(price) FILTER (WHERE i = floor((n - 1) * 0.991 + 0.5)) AS p991
FROM v GROUP BY time_pulled
