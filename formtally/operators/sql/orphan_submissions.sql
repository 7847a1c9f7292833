-- Each form submission naming an unregistered company, once per form and id.
SELECT DISTINCT 'RA' AS form, id, companyId, period, created_at FROM form_ra WHERE companyId NOT IN (SELECT id FROM companies)
UNION ALL
SELECT DISTINCT 'OZ', id, companyId, period, created_at FROM form_oz WHERE companyId NOT IN (SELECT id FROM companies)
UNION ALL
SELECT DISTINCT 'RCP', id, companyId, period, created_at FROM form_rcp WHERE companyId NOT IN (SELECT id FROM companies)
