-- References with a keyed-report block in the sample window, with their chosen name and INN.
WITH long AS (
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
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
  GROUP BY f.companyId, c.name, c.inn, f.period
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Claims_count, Cost_Product, Incoming_SON_Tracker, Suspension_Tracker, track_Usage_Defects, track_Factory_Defects, Track_Defects, Post_Sale_Repair_Costs, Accepted_Claims, Construction_Defects_Total, Factory_Defects_Total, Usage_Defects_Total, Factory_PKI_Defect_Total, Usage_PKI_Defect_Total, Unknown_Defects_Total, False_Defects_Total, Other_Defect_Total, Deviation_From_CD_TD_Total, Warranty_Product, Presented_Product_Count, First_Pass_Accepted_Count, Manufactured_Items_Total, Deviation_Approvals_Count, Target_Reliability_Metrics, Achieved_Reliability_Metrics, Mean_Time_To_Restoration))
UNION ALL
SELECT 'OZ' AS form, companyId, name, inn, period AS period, year, label, metric, value
FROM (
  SELECT f.companyId, c.name, c.inn, f.period, CAST(year(f.period) AS BIGINT) AS year, CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS Cost_Calculator
  FROM form_oz f JOIN companies c ON c.id = f.companyId
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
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
  WHERE f.period >= DATE '2024-03-01' AND f.period < DATE '2024-06-01'
  GROUP BY f.companyId, c.name, c.inn, year(f.period)
) UNPIVOT INCLUDE NULLS (value FOR metric IN (Product_Defect_Fatality_Monitor, Contract_Quality_Failure_Tracker, Fake_Product_Incidents_Counter, Products_Requiring_Restoration, One_Time_Restored_Count, Contracts_Realize))
),
ranked AS (
  SELECT CASE form WHEN 'RA' THEN 1 WHEN 'OZ' THEN 2 ELSE 3 END AS form_rank, * FROM long
  WHERE regexp_full_match(inn, '[+-]?[0-9]{1,19}')
),
r0 AS (SELECT line_no, ref, inn FROM roster WHERE regexp_matches(inn, '\S')),
allint AS (SELECT bool_and(regexp_full_match(ref, '[+-]?[0-9]+') AND TRY_CAST(ref AS BIGINT) IS NOT NULL) AS ok FROM roster),
r1 AS (
  SELECT line_no, CASE WHEN (SELECT ok FROM allint) THEN CAST(CAST(ref AS BIGINT) AS VARCHAR) ELSE ref END AS ref,
         CAST(trim(inn) AS BIGINT) AS inn FROM r0
),
r AS (SELECT inn, arg_max(ref, line_no) AS ref FROM r1 GROUP BY inn),
cand AS (SELECT r.ref, l.* FROM ranked l JOIN r ON CAST(l.inn AS BIGINT) = r.inn),
chosen AS (
  SELECT ref, arg_min(name, (form_rank, companyId)) AS name, arg_min(CAST(inn AS BIGINT), (form_rank, companyId)) AS inn
  FROM cand GROUP BY ref
),
cells AS (
  SELECT c.ref, c.year, c.label, c.metric, arg_max_null(c.value, (c.companyId, c.period)) AS value
  FROM cand c JOIN chosen h ON c.ref = h.ref AND CAST(c.inn AS BIGINT) = h.inn
  GROUP BY c.ref, c.year, c.label, c.metric
),
quarters AS (SELECT * FROM (VALUES (2024, 'Q1'), (2024, 'Q2')) q(year, label)),
metrics AS (SELECT * FROM (VALUES ('Claims_count'), ('Cost_Product'), ('Incoming_SON_Tracker'), ('Suspension_Tracker'), ('track_Usage_Defects'), ('track_Factory_Defects'), ('Track_Defects'), ('Post_Sale_Repair_Costs'), ('Accepted_Claims'), ('Construction_Defects_Total'), ('Factory_Defects_Total'), ('Usage_Defects_Total'), ('Factory_PKI_Defect_Total'), ('Usage_PKI_Defect_Total'), ('Unknown_Defects_Total'), ('False_Defects_Total'), ('Other_Defect_Total'), ('Deviation_From_CD_TD_Total'), ('Warranty_Product'), ('Presented_Product_Count'), ('First_Pass_Accepted_Count'), ('Manufactured_Items_Total'), ('Deviation_Approvals_Count'), ('Target_Reliability_Metrics'), ('Achieved_Reliability_Metrics'), ('Mean_Time_To_Restoration'), ('Cost_Calculator'), ('Product_Defect_Fatality_Monitor'), ('Contract_Quality_Failure_Tracker'), ('Fake_Product_Incidents_Counter'), ('Products_Requiring_Restoration'), ('One_Time_Restored_Count'), ('Contracts_Realize')) m(metric)),
report AS (
SELECT h.ref, h.name, h.inn, CAST(q.year AS BIGINT) AS year, q.label, m.metric, coalesce(c.value, 0.0) AS value
FROM chosen h CROSS JOIN quarters q CROSS JOIN metrics m
LEFT JOIN cells c ON c.ref = h.ref AND c.year = q.year AND c.label = q.label AND c.metric = m.metric
)
SELECT * FROM chosen
