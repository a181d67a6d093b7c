-- Relative change of each card between adjacent pulls of the whole table; gaps not bridged.
WITH daily AS (
  SELECT id, time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
cal AS (
  SELECT time_pulled, row_number() OVER (ORDER BY time_pulled) AS k
  FROM (SELECT DISTINCT time_pulled FROM price_panel)),
p AS (SELECT d.*, c.k FROM daily d JOIN cal c USING (time_pulled) WHERE d.price IS NOT NULL)
SELECT cur.id, prev.time_pulled AS prev_time, cur.time_pulled, prev.price AS prev_price, cur.price,
       (cur.price - prev.price) / prev.price AS change
FROM p cur JOIN p prev ON cur.id = prev.id AND prev.k = cur.k - 1
WHERE prev.price > 0
