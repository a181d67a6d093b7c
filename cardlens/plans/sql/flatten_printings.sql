-- One row per card_sets entry of every payload element, with cleaned prices.
WITH e AS (SELECT DISTINCT ON (pulled_at, position) * FROM card_feed),
x AS (SELECT e.*, unnest(range(0, len(card_sets))) AS set_index FROM e WHERE len(card_sets) > 0)
SELECT id AS card_id, pulled_at, position, CAST(set_index AS INTEGER) AS set_index, name,
       card_sets[set_index + 1].set_name AS set_name, card_sets[set_index + 1].set_code AS set_code,
       card_sets[set_index + 1].set_rarity AS rarity, card_sets[set_index + 1].set_rarity_code AS rarity_code,
       CASE WHEN regexp_full_match(card_sets[set_index + 1].set_price, '-?[0-9]+(\.[0-9]+)?')
                 AND card_sets[set_index + 1].set_price <> '0.00'
            THEN CAST(card_sets[set_index + 1].set_price AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(card_prices[1].tcgplayer_price, '-?[0-9]+(\.[0-9]+)?') AND card_prices[1].tcgplayer_price <> '0.00'
            THEN CAST(card_prices[1].tcgplayer_price AS DOUBLE) END AS tcgplayer_price,
       CASE WHEN regexp_full_match(card_prices[1].ebay_price, '-?[0-9]+(\.[0-9]+)?') AND card_prices[1].ebay_price <> '0.00'
            THEN CAST(card_prices[1].ebay_price AS DOUBLE) END AS ebay_price,
       CASE WHEN regexp_full_match(card_prices[1].amazon_price, '-?[0-9]+(\.[0-9]+)?') AND card_prices[1].amazon_price <> '0.00'
            THEN CAST(card_prices[1].amazon_price AS DOUBLE) END AS amazon_price,
       CASE WHEN regexp_full_match(card_prices[1].coolstuffinc_price, '-?[0-9]+(\.[0-9]+)?') AND card_prices[1].coolstuffinc_price <> '0.00'
            THEN CAST(card_prices[1].coolstuffinc_price AS DOUBLE) END AS coolstuffinc_price,
       misc_info[1].tcg_date AS tcg_date, misc_info[1].ocg_date AS ocg_date
FROM x
