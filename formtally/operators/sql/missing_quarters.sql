-- Quarters strictly inside a company's labelled RA span with no labelled RA row.
WITH q AS (
  SELECT DISTINCT companyId, year(period) * 4 + month(period) // 3 - 1 AS q
  FROM form_ra WHERE month(period) IN (3, 6, 9, 12)
), span AS (SELECT companyId, min(q) AS lo, max(q) AS hi FROM q GROUP BY companyId),
inside AS (SELECT companyId, unnest(range(lo + 1, hi)) AS q FROM span WHERE hi - lo > 1)
SELECT i.companyId, CAST(i.q // 4 AS BIGINT) AS year, 'Q' || CAST(i.q % 4 + 1 AS VARCHAR) AS label
FROM inside i ANTI JOIN q ON q.companyId = i.companyId AND q.q = i.q
