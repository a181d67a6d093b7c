-- Per transition and previous-price decile (linear edges, merged): count, mean and std of change.
WITH daily AS (
  SELECT id, time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
cal AS (SELECT time_pulled, row_number() OVER (ORDER BY time_pulled) AS k
        FROM (SELECT DISTINCT time_pulled FROM price_panel)),
p AS (SELECT d.*, c.k FROM daily d JOIN cal c USING (time_pulled) WHERE d.price IS NOT NULL),
ch AS (
  SELECT prev.time_pulled AS prev_time, cur.time_pulled, prev.price AS prev_price,
         (cur.price - prev.price) / prev.price AS change
  FROM p cur JOIN p prev ON cur.id = prev.id AND prev.k = cur.k - 1 WHERE prev.price > 0),
e AS (
  SELECT prev_time, time_pulled,
         list_distinct(quantile_cont(prev_price, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS edges
  FROM ch GROUP BY 1, 2),
b AS (
  SELECT ch.*, greatest(len(list_filter(e.edges, lambda x: x < ch.prev_price)) - 1, 0) AS decile
  FROM ch JOIN e USING (prev_time, time_pulled)),
grid AS (SELECT prev_time, time_pulled, unnest(range(0, greatest(len(edges) - 1, 1))) AS decile FROM e),
s AS (SELECT prev_time, time_pulled, decile, count(*) AS c, avg(change) AS m, stddev_samp(change) AS sd
      FROM b GROUP BY ALL)
SELECT g.prev_time, g.time_pulled, CAST(g.decile AS INTEGER) AS decile, coalesce(s.c, 0) AS count,
       round_even(s.m, 4) AS mean_change, round_even(s.sd, 4) AS std_change
FROM grid g LEFT JOIN s USING (prev_time, time_pulled, decile)
