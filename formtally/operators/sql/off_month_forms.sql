-- Quarterly form rows dated outside months 3, 6, 9, 12, one per form and id.
SELECT 'RA' AS form, id, any_value(companyId) AS companyId, any_value(period) AS period, count(*) AS copies
FROM form_ra WHERE month(period) NOT IN (3, 6, 9, 12) GROUP BY id
UNION ALL
SELECT 'OZ', id, any_value(companyId), any_value(period), count(*)
FROM form_oz WHERE month(period) NOT IN (3, 6, 9, 12) GROUP BY id
