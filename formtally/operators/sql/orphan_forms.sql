-- Form rows whose companyId is not a registered company, per form and companyId.
WITH rows AS (
  SELECT 'RA' AS form, id, companyId FROM form_ra
  UNION ALL SELECT 'OZ', id, companyId FROM form_oz
  UNION ALL SELECT 'RCP', id, companyId FROM form_rcp
)
SELECT form, companyId, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM rows WHERE companyId NOT IN (SELECT id FROM companies)
GROUP BY form, companyId
