-- Zero-based codes, in ascending code-point order, of five nominal fields of the latest payload.
WITH e AS (SELECT DISTINCT ON (position) id, position, coalesce(humanReadableCardType, 'Unknown') AS a,
                  coalesce(race, 'Unknown') AS b, coalesce(archetype, 'Unknown') AS c, coalesce(attribute, 'Unknown') AS d,
                  coalesce(frameType, 'Unknown') AS f
           FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed))
SELECT id AS card_id, position,
       CAST(dense_rank() OVER (ORDER BY a COLLATE "C") - 1 AS INTEGER) AS subtype_code,
       CAST(dense_rank() OVER (ORDER BY b COLLATE "C") - 1 AS INTEGER) AS race_code,
       CAST(dense_rank() OVER (ORDER BY c COLLATE "C") - 1 AS INTEGER) AS archetype_code,
       CAST(dense_rank() OVER (ORDER BY d COLLATE "C") - 1 AS INTEGER) AS attribute_code,
       CAST(dense_rank() OVER (ORDER BY f COLLATE "C") - 1 AS INTEGER) AS frame_code
FROM e
