-- Company INN read as the integer of its leading sign and digits after white space, else 0.
SELECT id, inn,
  CASE WHEN inn IS NULL THEN NULL
       WHEN regexp_extract(inn, '^\s*([+-]?[0-9]+)', 1) = '' THEN 0
       ELSE CAST(regexp_extract(inn, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS inn_value
FROM companies
