-- Company quarters whose RA field13 total lies more than 5 MADs from the quarter median.
WITH v AS (
  SELECT f.companyId, CAST(year(f.period) AS BIGINT) AS year,
    CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
    CAST(sum(f.field13) AS DOUBLE) AS value
  FROM form_ra f JOIN companies c ON c.id = f.companyId
  WHERE month(f.period) IN (3, 6, 9, 12)
  GROUP BY 1, 2, 3 HAVING sum(f.field13) IS NOT NULL
), m AS (SELECT year, label, median(value) AS median FROM v GROUP BY 1, 2),
d AS (SELECT v.*, m.median, abs(v.value - m.median) AS dev FROM v JOIN m USING (year, label)),
mad AS (SELECT year, label, median(dev) AS mad FROM d GROUP BY 1, 2)
SELECT companyId, year, label, value, median, mad
FROM d JOIN mad USING (year, label) WHERE mad > 0 AND dev > 5 * mad
