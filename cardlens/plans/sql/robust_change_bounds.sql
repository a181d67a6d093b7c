-- Linear 0.5% and 99.5% bounds of percent changes, overall and for later prices above five.
WITH daily AS (
  SELECT id, time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
cal AS (SELECT time_pulled, row_number() OVER (ORDER BY time_pulled) AS k
        FROM (SELECT DISTINCT time_pulled FROM price_panel)),
p AS (SELECT d.*, c.k FROM daily d JOIN cal c USING (time_pulled) WHERE d.price IS NOT NULL),
ch AS (SELECT 100 * (cur.price - prev.price) / prev.price AS pct, cur.price
       FROM p cur JOIN p prev ON cur.id = prev.id AND prev.k = cur.k - 1 WHERE prev.price > 0),
scoped AS (SELECT 'all' AS scope, pct FROM ch UNION ALL SELECT 'above_5', pct FROM ch WHERE price > 5),
scopes AS (SELECT * FROM (VALUES ('all'), ('above_5')) t(scope))
SELECT s.scope, count(x.pct) AS n, quantile_cont(x.pct, 0.005) AS lo, quantile_cont(x.pct, 0.995) AS hi
FROM scopes s LEFT JOIN scoped x USING (scope) GROUP BY s.scope
