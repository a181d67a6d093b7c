-- Cleaned vendor prices of every card element and their row-wise spread.
WITH e AS (
  SELECT DISTINCT ON (pulled_at, position) * FROM card_feed),
p AS (
  SELECT id AS card_id, pulled_at, position,
    [card_prices[1].tcgplayer_price, card_prices[1].ebay_price, card_prices[1].amazon_price,
     card_prices[1].coolstuffinc_price] AS raw
  FROM e),
c AS (
  SELECT card_id, pulled_at, position,
    list_transform(raw, lambda x: CASE WHEN x IS NULL OR x IN ('', '0.00') OR NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                  THEN NULL ELSE CAST(x AS DOUBLE) END) AS v
  FROM p)
SELECT card_id, pulled_at, position, v[1] AS tcgplayer_price, v[2] AS ebay_price, v[3] AS amazon_price,
       v[4] AS coolstuffinc_price,
       list_avg(v) AS average_price, list_max(v) AS max_price, list_min(v) AS min_price,
       list_max(v) - list_min(v) AS price_range, list_stddev_samp(v) AS price_stddev
FROM c
