-- Whole-panel price history of the twenty best watch-list cards, with their score.
WITH daily AS (
  SELECT id, time_pulled, min(name) AS name, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
recent AS (SELECT DISTINCT time_pulled FROM price_panel ORDER BY time_pulled DESC LIMIT 4),
kept AS (SELECT d.* FROM daily d JOIN recent USING (time_pulled) WHERE d.price > 0.5),
ret AS (SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS r FROM kept WINDOW w AS (PARTITION BY id ORDER BY time_pulled)),
m AS (SELECT id, 2 * stddev_samp(r) + 1.5 * max(abs(r)) + least(arg_max_null(price, time_pulled) / 10, 1) AS watch_score
      FROM ret GROUP BY id HAVING count(*) >= 3),
top AS (SELECT * FROM m ORDER BY watch_score DESC, id LIMIT 20)
SELECT d.id, d.time_pulled, d.name, d.price, top.watch_score
FROM daily d JOIN top USING (id) WHERE d.price IS NOT NULL AND d.name IS NOT NULL
