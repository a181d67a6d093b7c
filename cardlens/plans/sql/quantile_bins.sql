-- Decile bin of each latest-pull card price among merged linear quantile edges.
WITH v AS (
  SELECT id, max(tcgplayer_price) AS price FROM price_panel
  WHERE time_pulled = (SELECT max(time_pulled) FROM price_panel) GROUP BY id HAVING max(tcgplayer_price) IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(price, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM v),
b AS (SELECT v.id, v.price, greatest(len(list_filter(edges, lambda x: x < v.price)) - 1, 0) AS bin, edges FROM v, e)
SELECT id, price, CAST(bin AS INTEGER) AS bin, edges[bin + 1] AS lower, coalesce(edges[bin + 2], edges[bin + 1]) AS upper
FROM b
