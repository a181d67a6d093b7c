-- Per card of the latest payload: the printing with the smallest (TCG date, position, set index).
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT id, position, unnest(range(0, len(card_sets))) AS si, card_sets,
             CASE WHEN regexp_full_match(misc_info[1].tcg_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(misc_info[1].tcg_date, '%Y-%m-%d')::DATE END AS d
      FROM e WHERE len(card_sets) > 0)
SELECT id AS card_id, arg_min_null(d, (d, position, si)) AS tcg_date, arg_min_null(position, (d, position, si)) AS position,
       CAST(arg_min_null(si, (d, position, si)) AS INTEGER) AS set_index,
       arg_min_null(card_sets[si + 1].set_name, (d, position, si)) AS set_name,
       arg_min_null(card_sets[si + 1].set_code, (d, position, si)) AS set_code,
       arg_min_null(card_sets[si + 1].set_rarity, (d, position, si)) AS set_rarity
FROM x WHERE d IS NOT NULL GROUP BY id
