-- Per family of the latest payload: latest release month and days from it to the payload date.
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT archetype, pulled_at, misc_info[1].tcg_date AS rt, unnest(card_sets) AS s FROM e WHERE len(card_sets) > 0),
m AS (SELECT archetype, pulled_at,
             date_trunc('month', CASE WHEN regexp_full_match(rt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rt, '%Y-%m-%d') END)::DATE AS mo
      FROM x WHERE archetype IS NOT NULL)
SELECT archetype, max(mo) AS latest_month, CAST(CAST(max(pulled_at) AS DATE) - max(mo) AS INTEGER) AS days_since
FROM m GROUP BY archetype
