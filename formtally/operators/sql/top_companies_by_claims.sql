-- Ten companies with the most RA field13 per year; ties by smaller companyId.
WITH y AS (
  SELECT CAST(year(f.period) AS BIGINT) AS year, f.companyId, c.name, CAST(sum(f.field13) AS DOUBLE) AS claims
  FROM form_ra f JOIN companies c ON c.id = f.companyId
  WHERE month(f.period) IN (3, 6, 9, 12)
  GROUP BY 1, 2, 3 HAVING sum(f.field13) IS NOT NULL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY claims DESC, companyId) AS INTEGER) AS rank FROM y
)
SELECT year, rank, companyId, name, claims FROM r WHERE rank <= 10
