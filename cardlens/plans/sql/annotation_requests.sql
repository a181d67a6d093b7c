-- Labelling requests for the ten-percent sample, runs one to three.
WITH latest AS (SELECT max(time_pulled) AS t FROM price_panel),
pop AS (SELECT id, max(tcg_months_since_rel) AS value, min("desc") AS text FROM price_panel, latest
        WHERE time_pulled = latest.t GROUP BY id),
vals AS (SELECT * FROM pop WHERE value IS NOT NULL),
edges AS (SELECT quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM vals),
s AS (SELECT id, text, greatest(len(list_filter(list_distinct(e), lambda x: x < value)) - 1, 0) AS stratum,
             md5('42:' || CAST(id AS VARCHAR)) AS k FROM vals, edges),
r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY k, id) AS pos, count(*) OVER (PARTITION BY stratum) AS size FROM s),
items AS (SELECT id, coalesce(text, '') AS text FROM r WHERE pos <= round_even(0.1 * size, 0)),
runs AS (SELECT unnest([1, 2, 3]) AS run)
SELECT md5(CAST(id AS VARCHAR) || ':' || CAST(run AS VARCHAR)) AS request_id, id AS item_id, CAST(run AS INTEGER) AS run,
       replace('Assign one category to the card below.' || chr(10) || chr(10) || 'Card text: {text}', '{text}', text) AS prompt
FROM items, runs
