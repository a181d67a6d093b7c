-- Regex-token length profile of the distinct (item, breakdown) texts shown to the judge.
WITH t AS (SELECT DISTINCT item1 AS item, breakdown1 AS text FROM pair_judgments
           UNION SELECT DISTINCT item2, breakdown2 FROM pair_judgments),
n AS (SELECT coalesce(len(regexp_extract_all(text, '[\pL\pN_]+|[^\pL\pN_\s]')), 0) AS tokens FROM t)
SELECT count(*) AS n, avg(tokens) AS mean, stddev_samp(tokens) AS std, quantile_cont(tokens, 0.5) AS median,
       min(tokens) AS min, max(tokens) AS max FROM n
