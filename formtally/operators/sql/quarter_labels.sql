-- Distinct quarterly period dates with report year and quarter-end-month label.
SELECT period, CAST(year(period) AS BIGINT) AS year,
       CASE month(period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label
FROM (SELECT period FROM form_ra UNION SELECT period FROM form_oz)
