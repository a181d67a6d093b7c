-- Embedding input text of every element of the latest payload.
SELECT DISTINCT ON (position) id AS card_id, position,
       'Card Name: ' || coalesce(name, '') || ' | Description: ' || coalesce("desc", '') || ' | Type: '
         || coalesce(humanReadableCardType, '') AS embed_text
FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)
