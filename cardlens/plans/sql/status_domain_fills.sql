-- Statuses checked against the four known values with ranks; ordinal ranges; fills.
WITH e AS (SELECT DISTINCT ON (pulled_at, position) * FROM card_feed),
s AS (
  SELECT *,
    CASE WHEN banlist_info.ban_tcg IN ('Not Banned', 'Semi-Limited', 'Limited', 'Forbidden') THEN banlist_info.ban_tcg ELSE 'Not Banned' END AS t,
    CASE WHEN banlist_info.ban_ocg IN ('Not Banned', 'Semi-Limited', 'Limited', 'Forbidden') THEN banlist_info.ban_ocg ELSE 'Not Banned' END AS o,
    CASE WHEN banlist_info.ban_goat IN ('Not Banned', 'Semi-Limited', 'Limited', 'Forbidden') THEN banlist_info.ban_goat ELSE 'Not Banned' END AS g
  FROM e)
SELECT id AS card_id, pulled_at, position,
       t AS banlist_tcg, CAST(list_position(['Not Banned', 'Semi-Limited', 'Limited', 'Forbidden'], t) - 1 AS INTEGER) AS banlist_tcg_rank,
       o AS banlist_ocg, CAST(list_position(['Not Banned', 'Semi-Limited', 'Limited', 'Forbidden'], o) - 1 AS INTEGER) AS banlist_ocg_rank,
       g AS banlist_goat, CAST(list_position(['Not Banned', 'Semi-Limited', 'Limited', 'Forbidden'], g) - 1 AS INTEGER) AS banlist_goat_rank,
       CASE WHEN level BETWEEN 0 AND 13 THEN level END AS level,
       CASE WHEN scale BETWEEN 0 AND 13 THEN scale END AS scale,
       CASE WHEN linkval BETWEEN 1 AND 6 THEN linkval END AS linkval,
       coalesce(archetype, 'None') AS archetype,
       coalesce(CASE WHEN frameType = 'spell' THEN 'Spell' WHEN frameType = 'trap' THEN 'Trap' ELSE attribute END, 'None') AS attribute
FROM s
