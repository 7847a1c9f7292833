-- Rows of each source table, repeats counted.
SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
UNION ALL SELECT 'form_ra', count(*) FROM form_ra
UNION ALL SELECT 'form_oz', count(*) FROM form_oz
UNION ALL SELECT 'form_rcp', count(*) FROM form_rcp
