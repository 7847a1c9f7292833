-- Roster companies with a dense-report block in the sample window.
WITH long AS (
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
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
  GROUP BY f.companyId, c.name, c.inn, f.period
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Accepted_Claims, Achieved_Reliability_Metrics, Claims_count, Construction_Defects_Total, Contract_Quality_Failure_Tracker, Deviation_Approvals_Count, Factory_Defects_Total, Factory_PKI_Defect_Total, False_Defects_Total, First_Pass_Accepted_Count, Manufactured_Items_Total, Mean_Time_To_Restoration, Other_Defect_Total, Presented_Product_Count, Suspension_Tracker, Target_Reliability_Metrics, Track_Defects, track_Factory_Defects, track_Usage_Defects, Unknown_Defects_Total, Usage_Defects_Total, Usage_PKI_Defect_Total, Warranty_Product))
UNION ALL
SELECT 'OZ' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Cost_Calculator,
    CAST(sum(f.field7) AS DOUBLE) AS Post_Sale_Repair_Costs
  FROM form_oz f JOIN companies c ON c.id = f.companyId
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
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
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
  GROUP BY f.companyId, c.name, c.inn, year(f.period)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Contracts_Realize, Cost_Product, Fake_Product_Incidents_Counter, One_Time_Restored_Count, Product_Defect_Fatality_Monitor, Products_Requiring_Restoration))
),
r AS (SELECT ref, CAST(trim(inn) AS BIGINT) AS inn FROM roster WHERE inn <> ''),
active AS (
  SELECT DISTINCT r.ref, l.name, CAST(l.inn AS BIGINT) AS inn FROM long l JOIN r ON CAST(l.inn AS BIGINT) = r.inn
),
quarters AS (SELECT * FROM (VALUES (2024, 'Q1'), (2024, 'Q2')) q(year, label)),
metrics AS (SELECT * FROM (VALUES ('Accepted_Claims'), ('Achieved_Reliability_Metrics'), ('Claims_count'), ('Construction_Defects_Total'), ('Contract_Quality_Failure_Tracker'), ('Deviation_Approvals_Count'), ('Factory_Defects_Total'), ('Factory_PKI_Defect_Total'), ('False_Defects_Total'), ('First_Pass_Accepted_Count'), ('Manufactured_Items_Total'), ('Mean_Time_To_Restoration'), ('Other_Defect_Total'), ('Presented_Product_Count'), ('Suspension_Tracker'), ('Target_Reliability_Metrics'), ('Track_Defects'), ('track_Factory_Defects'), ('track_Usage_Defects'), ('Unknown_Defects_Total'), ('Usage_Defects_Total'), ('Usage_PKI_Defect_Total'), ('Warranty_Product'), ('Cost_Calculator'), ('Post_Sale_Repair_Costs'), ('Contracts_Realize'), ('Cost_Product'), ('Fake_Product_Incidents_Counter'), ('One_Time_Restored_Count'), ('Product_Defect_Fatality_Monitor'), ('Products_Requiring_Restoration')) m(metric)),
grid AS (SELECT a.ref, a.name, a.inn, CAST(q.year AS BIGINT) AS year, q.label, m.metric FROM active a, quarters q, metrics m),
report AS (
SELECT g.ref, g.name, g.inn, g.year, g.label, g.metric, coalesce(l.value, 0.0) AS value
FROM grid g LEFT JOIN long l
  ON g.name IS NOT DISTINCT FROM l.name AND g.inn = CAST(l.inn AS BIGINT) AND g.year = l.year
 AND g.label = l.label AND g.metric = l.metric
)
SELECT * FROM active
