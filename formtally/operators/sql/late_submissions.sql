-- Distinct submissions arriving at least 90 days after their period (00:00 UTC).
WITH rows AS (
  SELECT 'RA' AS form, id, companyId, period, created_at FROM form_ra
  UNION ALL SELECT 'OZ', id, companyId, period, created_at FROM form_oz
  UNION ALL SELECT 'RCP', id, companyId, period, created_at FROM form_rcp
), late AS (
  SELECT DISTINCT form, id, companyId, period, created_at,
    CAST(floor((epoch_us(created_at) - (CAST(period - DATE '1970-01-01' AS BIGINT) + 90) * 86400000000) / 86400000000.0) AS INTEGER) AS days_late
  FROM rows
)
SELECT * FROM late WHERE days_late >= 0
