-- Latest-payload printings in 30-day bins of days since their family's latest release (over 90 days).
WITH e AS (SELECT DISTINCT ON (position) * FROM card_feed WHERE pulled_at = (SELECT max(pulled_at) FROM card_feed)),
x AS (SELECT archetype, pulled_at, misc_info[1].tcg_date AS rt, unnest(card_sets) AS s FROM e WHERE len(card_sets) > 0),
m AS (SELECT archetype, pulled_at,
             date_trunc('month', CASE WHEN regexp_full_match(rt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rt, '%Y-%m-%d') END)::DATE AS mo
      FROM x WHERE archetype IS NOT NULL),
f AS (SELECT archetype, CAST(CAST(max(pulled_at) AS DATE) - max(mo) AS INTEGER) AS days_since FROM m GROUP BY archetype),
r AS (SELECT f.days_since FROM m JOIN f USING (archetype) WHERE f.days_since > 90),
b AS (SELECT CAST(floor(days_since / 30.0) AS BIGINT) AS bin, count(*) AS count FROM r GROUP BY 1)
SELECT bin, bin * 30.0 AS lower, (bin + 1) * 30.0 AS upper, count, count / ((SELECT count(*) FROM r) * 30.0) AS density FROM b
