-- Catalog-A RCP sums per company and calendar year, labelled Q4.
SELECT f.companyId, c.name, c.inn, CAST(year(f.period) AS BIGINT) AS year, 'Q4' AS label,
    CAST(sum(f.field10) AS DOUBLE) AS Contracts_Realize,
    CAST(sum(f.field2) AS DOUBLE) AS Cost_Product,
    CAST(sum(f.field131) AS DOUBLE) AS Fake_Product_Incidents_Counter,
    CAST(sum(f.field8) AS DOUBLE) AS One_Time_Restored_Count,
    CAST(sum(f.field1) AS DOUBLE) AS Product_Defect_Fatality_Monitor,
    CAST(sum(f.field7) AS DOUBLE) AS Products_Requiring_Restoration
  FROM form_rcp f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, year(f.period)
