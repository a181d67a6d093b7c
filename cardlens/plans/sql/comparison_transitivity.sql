-- Triples with a majority edge on all three pairs, and how many of them have no cycle.
WITH d AS (
  SELECT CASE lower(trim(decision)) WHEN 'text1' THEN item1 WHEN 'text2' THEN item2 END AS w,
         CASE lower(trim(decision)) WHEN 'text1' THEN item2 WHEN 'text2' THEN item1 END AS l
  FROM pair_judgments),
e AS (
  SELECT least(w, l) AS a, greatest(w, l) AS b, count(*) FILTER (WHERE w = least(w, l)) AS wa,
         count(*) FILTER (WHERE w = greatest(w, l)) AS wb
  FROM d WHERE w IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE w = least(w, l)) <> count(*) FILTER (WHERE w = greatest(w, l))),
t AS (
  SELECT e1.a AS p, e1.b AS q, e2.b AS r, e1.wa > e1.wb AS pq, e2.wa > e2.wb AS qr, e3.wa > e3.wb AS pr
  FROM e e1 JOIN e e2 ON e2.a = e1.b JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b)
SELECT count(*) AS triples, count(*) FILTER (WHERE NOT (pq = qr AND pr <> pq)) AS transitive,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT (pq = qr AND pr <> pq)) / count(*) END AS transitivity
FROM t
