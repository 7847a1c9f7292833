-- How much of the roster matches platform companies by integer INN.
WITH c AS (SELECT id, CAST(inn AS BIGINT) AS v FROM companies WHERE regexp_full_match(inn, '[0-9]+')),
r AS (SELECT line_no, regexp_matches(inn, '\S') AS filled, TRY_CAST(trim(inn) AS BIGINT) AS v FROM roster)
SELECT count(*) AS roster_rows,
  CAST(sum(CASE WHEN NOT filled THEN 1 ELSE 0 END) AS BIGINT) AS blank_inn_rows,
  CAST(sum(CASE WHEN filled AND v IN (SELECT v FROM c) THEN 1 ELSE 0 END) AS BIGINT) AS matched_rows,
  CAST(count(*) - sum(CASE WHEN NOT filled THEN 1 ELSE 0 END)
       - sum(CASE WHEN filled AND v IN (SELECT v FROM c) THEN 1 ELSE 0 END) AS BIGINT) AS unmatched_rows,
  (SELECT count(DISTINCT id) FROM c WHERE v IN (SELECT v FROM r WHERE filled)) AS matched_companies
FROM r
