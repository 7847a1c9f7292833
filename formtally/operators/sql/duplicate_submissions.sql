-- Submission ids occurring on two or more rows, per form.
SELECT 'RA' AS form, id, count(*) AS copies FROM form_ra GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'OZ', id, count(*) FROM form_oz GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'RCP', id, count(*) FROM form_rcp GROUP BY id HAVING count(*) > 1
