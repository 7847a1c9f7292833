-- Roster rows matching a company by INN where no company with that INN filed in the sample window.
WITH c AS (SELECT id, CAST(inn AS BIGINT) AS v FROM companies WHERE regexp_full_match(inn, '[0-9]+')),
filers AS (
  SELECT companyId FROM form_ra WHERE period >= DATE '2024-03-01' AND period < DATE '2024-06-01'
  UNION SELECT companyId FROM form_oz WHERE period >= DATE '2024-03-01' AND period < DATE '2024-06-01'
  UNION SELECT companyId FROM form_rcp WHERE period >= DATE '2024-03-01' AND period < DATE '2024-06-01'
),
active AS (SELECT v FROM c WHERE id IN (SELECT companyId FROM filers)),
r AS (SELECT line_no, ref, TRY_CAST(trim(inn) AS BIGINT) AS inn FROM roster WHERE regexp_matches(inn, '\S'))
SELECT line_no, ref, inn FROM r
WHERE inn IN (SELECT v FROM c) AND inn NOT IN (SELECT v FROM active)
