-- Per card with two non-null prices: first and last price, change and relative change.
WITH daily AS (
  SELECT id, time_pulled, min(name) AS name, max(tcgplayer_price) AS price
  FROM price_panel GROUP BY id, time_pulled)
SELECT id, arg_min_null(name, time_pulled) AS name, min(time_pulled) AS first_time,
       arg_min_null(price, time_pulled) AS first_price, max(time_pulled) AS last_time,
       arg_max_null(price, time_pulled) AS last_price, count(*) AS points,
       arg_max_null(price, time_pulled) - arg_min_null(price, time_pulled) AS change,
       CASE WHEN arg_min_null(price, time_pulled) = 0 THEN NULL
            ELSE (arg_max_null(price, time_pulled) - arg_min_null(price, time_pulled)) / arg_min_null(price, time_pulled) END
         AS rel_change
FROM daily WHERE price IS NOT NULL
GROUP BY id HAVING count(*) >= 2
