-- One card-level price per card and pull: greatest non-null price, least non-null name.
SELECT id, time_pulled, min(date_pulled) AS date_pulled, min(name) AS name,
       max(tcgplayer_price) AS price, count(*) AS rows
FROM price_panel
GROUP BY id, time_pulled
