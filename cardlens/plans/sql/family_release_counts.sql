-- Printings per family and release month in the latest payload.
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT archetype, misc_info[1].tcg_date AS rt, unnest(card_sets) AS s FROM e WHERE len(card_sets) > 0)
SELECT archetype,
       date_trunc('month', CASE WHEN regexp_full_match(rt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rt, '%Y-%m-%d') END)::DATE AS release_month,
       count(*) AS printings
FROM x GROUP BY ALL
