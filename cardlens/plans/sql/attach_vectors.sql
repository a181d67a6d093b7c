-- Vectors of distinct texts fanned out to the latest payload; null for texts with two vectors.
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
t AS (SELECT id AS card_id, position, 'Card Name: ' || coalesce(name, '') || ' | Description: ' || coalesce("desc", '')
             || ' | Type: ' || coalesce(humanReadableCardType, '') AS embed_text FROM e),
v AS (SELECT embed_text, CASE WHEN count(DISTINCT embedding) = 1 THEN any_value(embedding) END AS embedding
      FROM text_vectors GROUP BY embed_text)
SELECT t.card_id, t.position, t.embed_text, v.embedding FROM t LEFT JOIN v USING (embed_text)
