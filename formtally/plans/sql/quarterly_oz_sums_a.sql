-- Catalog-A OZ sums per company and period date.
SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Cost_Calculator,
    CAST(sum(f.field7) AS DOUBLE) AS Post_Sale_Repair_Costs
  FROM form_oz f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, f.period
