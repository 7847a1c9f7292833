-- Company quarters filed under two or more RA period dates.
SELECT companyId, CAST(year(period) AS BIGINT) AS year,
       CASE month(period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
       count(DISTINCT period) AS dates, min(period) AS first_date, max(period) AS last_date
FROM form_ra WHERE month(period) IN (3, 6, 9, 12)
GROUP BY 1, 2, 3 HAVING count(DISTINCT period) > 1
