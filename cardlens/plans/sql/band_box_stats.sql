-- Box-plot numbers of per-pull band coefficients of variation.
WITH daily AS (SELECT time_pulled, max(tcgplayer_price) AS price FROM price_panel GROUP BY id, time_pulled),
q AS (SELECT time_pulled, quantile_cont(price, [0.0, 0.5, 0.8, 0.95, 0.99, 1.0]) AS e
      FROM daily WHERE price IS NOT NULL GROUP BY time_pulled HAVING count(*) >= 2),
bands AS (SELECT * FROM (VALUES (0, 50, 1, 2), (50, 80, 2, 3), (80, 95, 3, 4), (95, 99, 4, 5), (99, 100, 5, 6)) b(lo_p, hi_p, li, hi_i)),
qb AS (SELECT q.time_pulled, b.lo_p, b.hi_p, q.e[b.li] AS lo, q.e[b.hi_i] AS hi FROM q CROSS JOIN bands b),
s AS (SELECT qb.time_pulled, qb.lo_p, any_value(qb.hi_p) AS hi_p, avg(d.price) AS mean, stddev_samp(d.price) AS std
      FROM qb LEFT JOIN daily d ON d.time_pulled = qb.time_pulled AND d.price BETWEEN qb.lo AND qb.hi GROUP BY ALL),
cv AS (SELECT lo_p, hi_p, std / mean AS cv FROM s WHERE mean <> 0 AND std IS NOT NULL),
st AS (SELECT lo_p, any_value(hi_p) AS hi_p, count(*) AS n, quantile_cont(cv, 0.25) AS q1, quantile_cont(cv, 0.5) AS median,
              quantile_cont(cv, 0.75) AS q3 FROM cv GROUP BY lo_p),
w AS (SELECT st.lo_p, min(cv.cv) FILTER (WHERE cv.cv >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(cv.cv) FILTER (WHERE cv.cv <= q3 + 1.5 * (q3 - q1)) AS wh FROM st JOIN cv USING (lo_p) GROUP BY st.lo_p)
SELECT st.lo_p AS band_low_pct, st.hi_p AS band_high_pct, st.n, q1, median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM cv WHERE cv.lo_p = st.lo_p AND (cv.cv < wl OR cv.cv > wh)) AS outliers
FROM st JOIN w USING (lo_p)
