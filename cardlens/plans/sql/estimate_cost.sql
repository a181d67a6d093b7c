-- Token totals and price of judging every comparison: word runs or single other non-space characters.
WITH t AS (
  SELECT coalesce(len(regexp_extract_all(breakdown1, '[\pL\pN_]+|[^\pL\pN_\s]')), 0)
       + coalesce(len(regexp_extract_all(breakdown2, '[\pL\pN_]+|[^\pL\pN_\s]')), 0) AS tokens
  FROM pair_judgments)
SELECT count(*) AS requests, coalesce(sum(tokens), 0) AS input_tokens, 20 * count(*) AS output_tokens,
       coalesce(sum(tokens), 0) / 1e6 * 0.25 + 20 * count(*) / 1e6 * 1.50 AS cost
FROM t
