-- Format count, word count, archetype flag and attribute override per card element.
WITH e AS (SELECT DISTINCT ON (pulled_at, position) * FROM card_feed)
SELECT id AS card_id, pulled_at, position,
       CAST(coalesce(len(list_distinct(misc_info[1].formats)) + CASE WHEN list_contains(misc_info[1].formats, NULL) THEN 1 ELSE 0 END, 0) AS INTEGER) AS num_formats,
       CAST(coalesce(len(regexp_extract_all("desc", '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}\x{000B}\x{001C}-\x{001F}]+')), 0) AS INTEGER) AS desc_length,
       CAST(archetype IS NOT NULL AS INTEGER) AS has_archetype,
       CASE WHEN frameType = 'spell' THEN 'Spell' WHEN frameType = 'trap' THEN 'Trap' ELSE attribute END AS attribute
FROM e
