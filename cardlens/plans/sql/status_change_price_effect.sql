-- Prices in the two weeks before and from each TCG list date on, of cards whose status changed.
WITH h AS (
  SELECT l.* FROM status_lists l
  WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
    AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)),
cal AS (SELECT date AS d, lag(date) OVER (ORDER BY date) AS p FROM (SELECT DISTINCT date FROM h)),
listed AS (SELECT card_name, date, min(status) AS status FROM h GROUP BY card_name, date),
daily AS (
  SELECT id, time_pulled, min(date_pulled) AS day, min(name) AS name, max(tcgplayer_price) AS price
  FROM price_panel GROUP BY id, time_pulled HAVING max(tcgplayer_price) > 0),
w AS (
  SELECT cal.d, cal.p, daily.id,
         avg(price) FILTER (WHERE day < d) AS b, avg(price) FILTER (WHERE day >= d) AS a,
         arg_max(name, time_pulled) FILTER (WHERE day < d AND name IS NOT NULL) AS name
  FROM daily JOIN cal ON p IS NOT NULL AND day BETWEEN d - 14 AND d + 13
  GROUP BY cal.d, cal.p, daily.id),
m AS (
  SELECT w.*, a / b - 1 AS change, coalesce(o.status, 'Not Banned') AS old_status, coalesce(n.status, 'Not Banned') AS new_status
  FROM w LEFT JOIN listed o ON o.card_name = w.name AND o.date = w.p LEFT JOIN listed n ON n.card_name = w.name AND n.date = w.d
  WHERE a IS NOT NULL AND b IS NOT NULL),
market AS (SELECT d, median(change) AS market_change FROM m WHERE old_status = new_status GROUP BY d)
SELECT d AS list_date, id, name, old_status, new_status, b AS price_before, a AS price_after, change, market_change,
       change - market_change AS effect
FROM m LEFT JOIN market USING (d) WHERE old_status <> new_status
