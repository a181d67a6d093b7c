-- Per landed file: counts, pull-time range, landing time, nulls, zeros and the date in its name.
SELECT source_file, count(*) AS rows, count(DISTINCT date_pulled) AS distinct_dates, count(DISTINCT id) AS distinct_cards,
       min(time_pulled) AS first_pulled, max(time_pulled) AS last_pulled, min(landed_at) AS landed_at,
       count(*) FILTER (WHERE name IS NULL) AS null_names, count(*) FILTER (WHERE tcgplayer_price IS NULL) AS null_prices,
       count(*) FILTER (WHERE tcgplayer_price = 0) AS zero_prices,
       coalesce(try_strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d'),
                try_strptime(regexp_extract(source_file, '([0-9]{4}_[0-9]{2}_[0-9]{2})', 1), '%Y_%m_%d'))::DATE AS file_date
FROM price_panel GROUP BY source_file
