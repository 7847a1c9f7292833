-- Companies whose INN is not a strict 64-bit integer, and whether they filed any form.
SELECT id, inn,
  id IN (SELECT companyId FROM form_ra UNION SELECT companyId FROM form_oz UNION SELECT companyId FROM form_rcp) AS has_forms
FROM companies
WHERE inn IS NULL OR NOT regexp_full_match(inn, '[+-]?[0-9]{1,19}') OR TRY_CAST(inn AS BIGINT) IS NULL
