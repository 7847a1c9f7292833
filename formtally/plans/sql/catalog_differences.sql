-- Per company, quarter and differing metric: catalog-A vs catalog-B totals where they differ.
WITH la AS (
SELECT 'RA' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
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
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Accepted_Claims, Achieved_Reliability_Metrics, Claims_count, Construction_Defects_Total, Contract_Quality_Failure_Tracker, Deviation_Approvals_Count, Factory_Defects_Total, Factory_PKI_Defect_Total, False_Defects_Total, First_Pass_Accepted_Count, Manufactured_Items_Total, Mean_Time_To_Restoration, Other_Defect_Total, Presented_Product_Count, Suspension_Tracker, Target_Reliability_Metrics, Track_Defects, track_Factory_Defects, track_Usage_Defects, Unknown_Defects_Total, Usage_Defects_Total, Usage_PKI_Defect_Total, Warranty_Product))
UNION ALL
SELECT 'OZ' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Cost_Calculator,
    CAST(sum(f.field7) AS DOUBLE) AS Post_Sale_Repair_Costs
  FROM form_oz f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, f.period
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Cost_Calculator, Post_Sale_Repair_Costs))
UNION ALL
SELECT 'RCP' AS form, companyId, name, inn, CAST(NULL AS DATE) AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, CAST(year(f.period) AS BIGINT) AS year, 'Q4' AS label,
    CAST(sum(f.field10) AS DOUBLE) AS Contracts_Realize,
    CAST(sum(f.field2) AS DOUBLE) AS Cost_Product,
    CAST(sum(f.field131) AS DOUBLE) AS Fake_Product_Incidents_Counter,
    CAST(sum(f.field8) AS DOUBLE) AS One_Time_Restored_Count,
    CAST(sum(f.field1) AS DOUBLE) AS Product_Defect_Fatality_Monitor,
    CAST(sum(f.field7) AS DOUBLE) AS Products_Requiring_Restoration
  FROM form_rcp f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, year(f.period)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Contracts_Realize, Cost_Product, Fake_Product_Incidents_Counter, One_Time_Restored_Count, Product_Defect_Fatality_Monitor, Products_Requiring_Restoration))
), lb AS (
SELECT 'RA' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Claims_count,
    CAST(sum(f.field3) AS DOUBLE) AS Cost_Product,
    CAST(sum(f.field25) AS DOUBLE) AS Incoming_SON_Tracker,
    CAST(sum(f.field10) AS DOUBLE) AS Suspension_Tracker,
    CAST(sum(f.field162) AS DOUBLE) AS track_Usage_Defects,
    CAST(sum(f.field161) AS DOUBLE) AS track_Factory_Defects,
    CAST(coalesce(sum(f.field162), 0) + coalesce(sum(f.field161), 0) AS DOUBLE) AS Track_Defects,
    CAST(sum(f.field4) AS DOUBLE) AS Post_Sale_Repair_Costs,
    CAST(sum(f.field14) AS DOUBLE) AS Accepted_Claims,
    CAST(sum(f.field18) AS DOUBLE) AS Construction_Defects_Total,
    CAST(sum(f.field19) AS DOUBLE) AS Factory_Defects_Total,
    CAST(sum(f.field22) AS DOUBLE) AS Usage_Defects_Total,
    CAST(sum(f.field20) AS DOUBLE) AS Factory_PKI_Defect_Total,
    CAST(sum(f.field21) AS DOUBLE) AS Usage_PKI_Defect_Total,
    CAST(sum(f.field23) AS DOUBLE) AS Unknown_Defects_Total,
    CAST(sum(f.field341) AS DOUBLE) AS False_Defects_Total,
    CAST(sum(f.field24) AS DOUBLE) AS Other_Defect_Total,
    CAST(sum(f.field9) AS DOUBLE) AS Deviation_From_CD_TD_Total,
    CAST(sum(f.field2) AS DOUBLE) AS Warranty_Product,
    CAST(sum(f.field6) AS DOUBLE) AS Presented_Product_Count,
    CAST(sum(f.field7) AS DOUBLE) AS First_Pass_Accepted_Count,
    CAST(sum(f.field8) AS DOUBLE) AS Manufactured_Items_Total,
    CAST(sum(f.field9) AS DOUBLE) AS Deviation_Approvals_Count,
    CAST(sum(f.field12) AS DOUBLE) AS Target_Reliability_Metrics,
    CAST(sum(f.field11) AS DOUBLE) AS Achieved_Reliability_Metrics,
    CAST(sum(f.field34) AS DOUBLE) AS Mean_Time_To_Restoration
  FROM form_ra f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, f.period
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Claims_count, Cost_Product, Incoming_SON_Tracker, Suspension_Tracker, track_Usage_Defects, track_Factory_Defects, Track_Defects, Post_Sale_Repair_Costs, Accepted_Claims, Construction_Defects_Total, Factory_Defects_Total, Usage_Defects_Total, Factory_PKI_Defect_Total, Usage_PKI_Defect_Total, Unknown_Defects_Total, False_Defects_Total, Other_Defect_Total, Deviation_From_CD_TD_Total, Warranty_Product, Presented_Product_Count, First_Pass_Accepted_Count, Manufactured_Items_Total, Deviation_Approvals_Count, Target_Reliability_Metrics, Achieved_Reliability_Metrics, Mean_Time_To_Restoration))
UNION ALL
SELECT 'OZ' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Cost_Calculator
  FROM form_oz f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, f.period
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Cost_Calculator))
UNION ALL
SELECT 'RCP' AS form, companyId, name, inn, CAST(NULL AS DATE) AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, CAST(year(f.period) AS BIGINT) AS year, 'Q4' AS label,
    CAST(sum(f.field1) AS DOUBLE) AS Product_Defect_Fatality_Monitor,
    CAST(sum(f.field9) AS DOUBLE) AS Contract_Quality_Failure_Tracker,
    CAST(sum(f.field131) AS DOUBLE) AS Fake_Product_Incidents_Counter,
    CAST(sum(f.field8) AS DOUBLE) AS Products_Requiring_Restoration,
    CAST(sum(f.field9) AS DOUBLE) AS One_Time_Restored_Count,
    CAST(sum(f.field10) AS DOUBLE) AS Contracts_Realize
  FROM form_rcp f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, c.name, c.inn, year(f.period)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Product_Defect_Fatality_Monitor, Contract_Quality_Failure_Tracker, Fake_Product_Incidents_Counter, Products_Requiring_Restoration, One_Time_Restored_Count, Contracts_Realize))
),
a AS (SELECT companyId, year, label, metric, sum(value) AS a_total FROM la WHERE metric IN ('Contract_Quality_Failure_Tracker', 'Track_Defects', 'Post_Sale_Repair_Costs', 'Cost_Product', 'One_Time_Restored_Count', 'Products_Requiring_Restoration') GROUP BY 1, 2, 3, 4),
b AS (SELECT companyId, year, label, metric, sum(value) AS b_total FROM lb WHERE metric IN ('Contract_Quality_Failure_Tracker', 'Track_Defects', 'Post_Sale_Repair_Costs', 'Cost_Product', 'One_Time_Restored_Count', 'Products_Requiring_Restoration') GROUP BY 1, 2, 3, 4)
SELECT coalesce(a.companyId, b.companyId) AS companyId, coalesce(a.year, b.year) AS year,
       coalesce(a.label, b.label) AS label, coalesce(a.metric, b.metric) AS metric, a_total, b_total
FROM a FULL OUTER JOIN b ON a.companyId = b.companyId AND a.year = b.year
  AND a.label IS NOT DISTINCT FROM b.label AND a.metric = b.metric
WHERE a_total IS DISTINCT FROM b_total
