-- First printing row per card, pull, set name and rarity; counts after dedup.
WITH e AS (SELECT DISTINCT ON (pulled_at, position) * FROM card_feed),
x AS (SELECT id, pulled_at, position, name, unnest(range(0, len(card_sets))) AS si, card_sets FROM e WHERE len(card_sets) > 0),
r AS (SELECT id, pulled_at, position, si, name, card_sets[si + 1].set_name AS set_name, card_sets[si + 1].set_rarity AS rarity,
             card_sets[si + 1].set_rarity_code AS rarity_code, card_sets[si + 1].set_code AS set_code,
             CASE WHEN regexp_full_match(card_sets[si + 1].set_price, '-?[0-9]+(\.[0-9]+)?') AND card_sets[si + 1].set_price <> '0.00'
                  THEN CAST(card_sets[si + 1].set_price AS DOUBLE) END AS price FROM x),
g AS (SELECT id AS card_id, pulled_at, set_name, rarity, arg_min_null(name, (position, si)) AS name,
             arg_min_null(rarity_code, (position, si)) AS rarity_code, arg_min_null(price, (position, si)) AS price,
             arg_min_null(set_code, (position, si)) FILTER (WHERE set_code IS NOT NULL) AS set_code
      FROM r GROUP BY ALL)
SELECT card_id, name, set_name, rarity, rarity_code, price, pulled_at AS time_pulled, set_code,
       count(*) OVER (PARTITION BY card_id, pulled_at) AS num_printings,
       count(DISTINCT rarity) OVER (PARTITION BY card_id, pulled_at) AS num_rarities
FROM g
