-- Platform RA field13 totals and filing companies per labelled quarter.
SELECT CAST(year(f.period) AS BIGINT) AS year,
       CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
       CAST(sum(f.field13) AS DOUBLE) AS claims, count(DISTINCT f.companyId) AS companies
FROM form_ra f JOIN companies c ON c.id = f.companyId
WHERE month(f.period) IN (3, 6, 9, 12)
GROUP BY 1, 2
