-- Totals of 2024 and 2025 as known on 2026-01-15, and what they come to when late forms are in:
-- known / the median share of a quarter's total that had arrived at the same age in 2019 to 2023.
WITH catalog(metric, form, field) AS (VALUES
    ('Accepted_Claims', 'RA', 'field14'),
    ('Achieved_Reliability_Metrics', 'RA', 'field11'),
    ('Claims_count', 'RA', 'field13'),
    ('Construction_Defects_Total', 'RA', 'field18'),
    ('Contract_Quality_Failure_Tracker', 'RA', 'field9'),
    ('Deviation_Approvals_Count', 'RA', 'field9'),
    ('Factory_Defects_Total', 'RA', 'field19'),
    ('Factory_PKI_Defect_Total', 'RA', 'field20'),
    ('False_Defects_Total', 'RA', 'field341'),
    ('First_Pass_Accepted_Count', 'RA', 'field7'),
    ('Manufactured_Items_Total', 'RA', 'field8'),
    ('Mean_Time_To_Restoration', 'RA', 'field34'),
    ('Other_Defect_Total', 'RA', 'field24'),
    ('Presented_Product_Count', 'RA', 'field6'),
    ('Suspension_Tracker', 'RA', 'field10'),
    ('Target_Reliability_Metrics', 'RA', 'field12'),
    ('Track_Defects', 'RA', 'field5'),
    ('track_Factory_Defects', 'RA', 'field161'),
    ('track_Usage_Defects', 'RA', 'field162'),
    ('Unknown_Defects_Total', 'RA', 'field23'),
    ('Usage_Defects_Total', 'RA', 'field22'),
    ('Usage_PKI_Defect_Total', 'RA', 'field21'),
    ('Warranty_Product', 'RA', 'field2'),
    ('Cost_Calculator', 'OZ', 'field13'),
    ('Post_Sale_Repair_Costs', 'OZ', 'field7'),
    ('Contracts_Realize', 'RCP', 'field10'),
    ('Cost_Product', 'RCP', 'field2'),
    ('Fake_Product_Incidents_Counter', 'RCP', 'field131'),
    ('One_Time_Restored_Count', 'RCP', 'field8'),
    ('Product_Defect_Fatality_Monitor', 'RCP', 'field1'),
    ('Products_Requiring_Restoration', 'RCP', 'field7')
),
cells AS (
  SELECT 'RA' AS form, * FROM (UNPIVOT form_ra ON COLUMNS('^field') INTO NAME field VALUE value)
  UNION ALL SELECT 'OZ', * FROM (UNPIVOT form_oz ON COLUMNS('^field') INTO NAME field VALUE value)
  UNION ALL SELECT 'RCP', * FROM (UNPIVOT form_rcp ON COLUMNS('^field') INTO NAME field VALUE value)
),
known AS (
  SELECT metric, CAST(year(period) AS BIGINT) AS year, created_at, value,
    make_date(year(period), CASE WHEN form = 'RCP' THEN 12 ELSE month(period) END, 1) AS start
  FROM cells JOIN catalog USING (form, field)
  WHERE companyId IN (SELECT id FROM companies) AND created_at < TIMESTAMPTZ '2026-01-15 00:00:00+00'
    AND (form = 'RCP' OR month(period) IN (3, 6, 9, 12))
),
quarters AS (
  SELECT CAST(y AS BIGINT) AS year, 'Q' || q AS label, make_date(y, 3 * q, 1) AS start, DATE '2026-01-15' - make_date(y, 3 * q, 1) AS age
  FROM (SELECT unnest([2024, 2025]) AS y), (SELECT unnest([1, 2, 3, 4]) AS q)
),
shares AS (
  SELECT metric, age, coalesce(sum(value) FILTER (created_at < CAST(k.start + CAST(age AS INTEGER) AS TIMESTAMP) AT TIME ZONE 'UTC'), 0)::DOUBLE / sum(value)::DOUBLE AS share
  FROM known k, (SELECT age FROM quarters) WHERE k.year BETWEEN 2019 AND 2023
  GROUP BY metric, k.start, age HAVING sum(value) > 0
),
usual AS (SELECT metric, age, median(share) AS completeness FROM shares GROUP BY metric, age),
totals AS (SELECT metric, start, sum(value)::DOUBLE AS known FROM known GROUP BY metric, start)
SELECT year, label, metric, coalesce(known, 0) AS known, completeness, CASE WHEN completeness > 0 THEN coalesce(known, 0) / completeness END AS estimate
FROM quarters CROSS JOIN (SELECT metric FROM catalog) LEFT JOIN totals USING (metric, start) LEFT JOIN usual USING (metric, age)
