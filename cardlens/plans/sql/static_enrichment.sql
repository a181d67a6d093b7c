-- Static columns of the latest payload's first matching printing on every price row.
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT *, unnest(range(0, len(card_sets))) AS si FROM e WHERE len(card_sets) > 0),
k AS (SELECT id, name, card_sets[si + 1].set_name AS set_name, card_sets[si + 1].set_code AS set_code,
             card_sets[si + 1].set_rarity AS set_rarity, position, si, type, frameType, race, attribute, archetype, level FROM x),
f AS (SELECT DISTINCT ON (id, name, set_name, set_code, set_rarity) * FROM k
      ORDER BY id, name, set_name, set_code, set_rarity, position, si)
SELECT p.id, p.time_pulled, p.name, p.set_name, p.set_code, p.set_rarity,
       f.type, f.frameType, f.race, f.attribute, f.archetype, f.level
FROM price_panel p LEFT JOIN f
  ON p.id IS NOT DISTINCT FROM f.id AND p.name IS NOT DISTINCT FROM f.name
 AND p.set_name IS NOT DISTINCT FROM f.set_name AND p.set_code IS NOT DISTINCT FROM f.set_code
 AND p.set_rarity IS NOT DISTINCT FROM f.set_rarity
