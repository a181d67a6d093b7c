-- Fifty cards from each of twenty release-age strata of the latest pull, in seeded MD5 order.
WITH latest AS (SELECT max(time_pulled) AS t FROM price_panel),
pop AS (SELECT id, max(tcg_months_since_rel) AS value FROM price_panel, latest WHERE time_pulled = latest.t
        GROUP BY id HAVING max(tcg_months_since_rel) IS NOT NULL),
edges AS (SELECT list_distinct(quantile_cont(value, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55,
                                                   0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0])) AS e FROM pop),
s AS (SELECT id, value, greatest(len(list_filter(e, lambda x: x < value)) - 1, 0) AS stratum,
             md5('42:' || CAST(id AS VARCHAR)) AS k FROM pop, edges),
r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY k, id) AS pos FROM s)
SELECT id, value, CAST(stratum AS INTEGER) AS stratum FROM r WHERE pos <= 50
