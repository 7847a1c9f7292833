-- Distinct RA filing companies per labelled quarter.
SELECT CAST(year(period) AS BIGINT) AS year,
       CASE month(period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
       count(DISTINCT companyId) AS companies
FROM form_ra WHERE month(period) IN (3, 6, 9, 12) GROUP BY 1, 2
