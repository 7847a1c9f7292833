-- Claims_count sums per company and period date printed as plain decimals and as float literals.
WITH v AS (
  SELECT f.companyId, f.period, CAST(sum(f.field13) AS DOUBLE) AS value
  FROM form_ra f JOIN companies c ON c.id = f.companyId
  GROUP BY f.companyId, f.period HAVING sum(f.field13) IS NOT NULL
), t AS (SELECT *, CAST(value AS VARCHAR) AS s FROM v)
SELECT companyId, period, value,
  CASE WHEN s LIKE '%e%'
       THEN regexp_replace(regexp_replace(CAST(CAST(value AS DECIMAL(38, 10)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')
       ELSE regexp_replace(s, '\.0$', '') END AS keyed_text,
  s AS dense_text
FROM t
