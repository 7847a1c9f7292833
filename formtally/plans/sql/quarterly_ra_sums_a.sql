-- Catalog-A RA sums per company and period date.
SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field14) AS DOUBLE) AS Accepted_Claims,
    CAST(sum(f.field11) AS DOUBLE) AS Achieved_Reliability_Metrics,
    CAST(sum(f.field13) AS DOUBLE) AS Claims_count,
    CAST(sum(f.field18) AS DOUBLE) AS Construction_Defects_Total,
    CAST(sum(f.field9) AS DOUBLE) AS Contract_Quality_Failure_Tracker,
    CAST(sum(f.field9) AS DOUBLE) AS Deviation_Approvals_Count,
    CAST(sum(f.field19) AS DOUBLE) AS Factory_Defects_Total,
    CAST(sum(f.field20) AS DOUBLE) AS Factory_PKI_Defect_Total,
    CAST(sum(f.field341) AS DOUBLE) AS False_Defects_Total,
    CAST(sum(f.field7) AS DOUBLE) AS First_Pass_Accepted_Count,
    CAST(sum(f.field8) AS DOUBLE) AS Manufactured_Items_Total,
    CAST(sum(f.field34) AS DOUBLE) AS Mean_Time_To_Restoration,
    CAST(sum(f.field24) AS DOUBLE) AS Other_Defect_Total,
    CAST(sum(f.field6) AS DOUBLE) AS Presented_Product_Count,
    CAST(sum(f.field10) AS DOUBLE) AS Suspension_Tracker,
    CAST(sum(f.field12) AS DOUBLE) AS Target_Reliability_Metrics,
    CAST(sum(f.field5) AS DOUBLE) AS Track_Defects,
    CAST(sum(f.field161) AS DOUBLE) AS track_Factory_Defects,
    CAST(sum(f.field162) AS DOUBLE) AS track_Usage_Defects,
    CAST(sum(f.field23) AS DOUBLE) AS Unknown_Defects_Total,
    CAST(sum(f.field22) AS DOUBLE) AS Usage_Defects_Total,
    CAST(sum(f.field21) AS DOUBLE) AS Usage_PKI_Defect_Total,
    CAST(sum(f.field2) AS DOUBLE) AS Warranty_Product
  FROM form_ra f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, f.period
