-- Ten percent (half to even) of the latest pull's cards from each of ten release-age strata.
WITH latest AS (SELECT max(time_pulled) AS t FROM price_panel),
pop AS (
  SELECT id, max(tcg_months_since_rel) AS value FROM price_panel, latest
  WHERE time_pulled = latest.t GROUP BY id HAVING max(tcg_months_since_rel) IS NOT NULL),
edges AS (
  SELECT list_distinct(list_sort(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM pop),
s AS (
  SELECT id, value, greatest(len(list_filter(e, lambda x: x < value)) - 1, 0) AS stratum,
         md5('42:' || CAST(id AS VARCHAR)) AS k
  FROM pop, edges),
r AS (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY k, id) AS pos,
         count(*) OVER (PARTITION BY stratum) AS size FROM s)
SELECT id, value, CAST(stratum AS INTEGER) AS stratum FROM r WHERE pos <= round_even(0.1 * size, 0)
