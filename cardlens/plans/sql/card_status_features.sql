-- Five restriction counters per (id, name) of the latest payload, zero without history.
WITH h AS (
  SELECT l.* FROM status_lists l
  WHERE l.format = 'TCG' AND l.status IN ('Forbidden', 'Limited', 'Semi-Limited')
    AND EXISTS (SELECT 1 FROM status_index i WHERE i.payload_ok AND i.format = l.format AND i.date = l.date)),
cal AS (SELECT DISTINCT date FROM h),
names AS (SELECT DISTINCT card_name FROM h),
grid AS (SELECT n.card_name, c.date, coalesce(min(h.status), 'Not Banned') AS status
         FROM names n CROSS JOIN cal c LEFT JOIN h ON h.card_name = n.card_name AND h.date = c.date GROUP BY ALL),
ch AS (SELECT card_name, count(*) FILTER (WHERE prev IS NOT NULL AND status <> prev) AS status_changes
       FROM (SELECT *, lag(status) OVER (PARTITION BY card_name ORDER BY date) AS prev FROM grid) GROUP BY card_name),
c AS (SELECT card_name, count(*) AS num_banlists, count(*) FILTER (WHERE status = 'Forbidden') AS num_forbidden,
             count(*) FILTER (WHERE status = 'Limited') AS num_limited,
             count(*) FILTER (WHERE status = 'Semi-Limited') AS num_semi_limited FROM h GROUP BY card_name),
cards AS (SELECT DISTINCT id, name FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed))
SELECT cards.id, cards.name, coalesce(num_banlists, 0) AS num_banlists, coalesce(num_forbidden, 0) AS num_forbidden,
       coalesce(num_limited, 0) AS num_limited, coalesce(num_semi_limited, 0) AS num_semi_limited,
       coalesce(status_changes, 0) AS status_changes
FROM cards LEFT JOIN c ON c.card_name = cards.name LEFT JOIN ch ON ch.card_name = cards.name
