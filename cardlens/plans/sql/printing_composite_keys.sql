-- Printing key of id, rarity code and set code for the latest payload, with its repeat count.
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT position, unnest(range(0, len(card_sets))) AS si, id, card_sets FROM e WHERE len(card_sets) > 0),
k AS (SELECT position, CAST(si AS INTEGER) AS set_index, id AS card_id,
             CAST(id AS VARCHAR) || '_' || coalesce(card_sets[si + 1].set_rarity_code, '') || '_' || coalesce(card_sets[si + 1].set_code, '') AS unique_id
      FROM x)
SELECT *, count(*) OVER (PARTITION BY unique_id) AS duplicates FROM k
