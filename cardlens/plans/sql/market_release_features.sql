-- Release dates, exclusivity, days since release, first market and delay per element.
WITH e AS (SELECT DISTINCT ON (pulled_at, position) * FROM card_feed),
d AS (SELECT id, pulled_at, position, misc_info[1].tcg_date AS rt, misc_info[1].ocg_date AS ro,
             CASE WHEN regexp_full_match(misc_info[1].tcg_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(misc_info[1].tcg_date, '%Y-%m-%d')::DATE END AS t,
             CASE WHEN regexp_full_match(misc_info[1].ocg_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(misc_info[1].ocg_date, '%Y-%m-%d')::DATE END AS o
      FROM e)
SELECT id AS card_id, pulled_at, position, t AS tcg_date, o AS ocg_date,
       CAST(ro IS NULL AS INTEGER) AS is_tcg_exclusive, CAST(rt IS NULL AS INTEGER) AS is_ocg_exclusive,
       CAST(CAST(pulled_at AS DATE) - t AS INTEGER) AS days_since_tcg_release,
       CAST(CAST(pulled_at AS DATE) - o AS INTEGER) AS days_since_ocg_release,
       CASE WHEN t < o OR o IS NULL THEN 'TCG' WHEN o < t OR t IS NULL THEN 'OCG' ELSE 'Unknown' END AS first_market,
       CAST(abs(t - o) AS INTEGER) AS market_delay
FROM d
