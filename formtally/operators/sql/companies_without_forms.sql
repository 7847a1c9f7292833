-- Registered companies named by no form row.
SELECT id, name, inn FROM companies
WHERE id NOT IN (SELECT companyId FROM form_ra UNION SELECT companyId FROM form_oz UNION SELECT companyId FROM form_rcp)
