-- Per RA filer: labelled quarters filed in 2019..2025 out of 28, with first and last quarter.
WITH q AS (
  SELECT DISTINCT companyId, year(period) * 4 + month(period) // 3 - 1 AS q
  FROM form_ra WHERE month(period) IN (3, 6, 9, 12) AND year(period) BETWEEN 2019 AND 2025
)
SELECT companyId, count(*) AS quarters, count(*) / 28.0 AS share,
       CAST(min(q) // 4 AS BIGINT) AS first_year, 'Q' || CAST(min(q) % 4 + 1 AS VARCHAR) AS first_label,
       CAST(max(q) // 4 AS BIGINT) AS last_year, 'Q' || CAST(max(q) % 4 + 1 AS VARCHAR) AS last_label
FROM q GROUP BY companyId
