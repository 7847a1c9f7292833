-- Claims per manufactured item by company and quarter, with limits of three standard deviations around the company's average.
WITH quarters AS (
  SELECT companyId, CAST(year(period) AS BIGINT) AS year, 'Q' || month(period) // 3 AS label,
    coalesce(sum(field13), 0) AS claims, coalesce(sum(field8), 0) AS items
  FROM form_ra WHERE month(period) IN (3, 6, 9, 12) AND companyId IN (SELECT id FROM companies)
  GROUP BY ALL HAVING coalesce(sum(field8), 0) > 0
),
sides AS (
  SELECT *, sum(claims) OVER c AS all_claims, sum(items) OVER c AS all_items,
    sign(CAST(claims * 100 AS HUGEINT) * CAST(sum(items) OVER c * 100 AS HUGEINT)
       - CAST(sum(claims) OVER c * 100 AS HUGEINT) * CAST(items * 100 AS HUGEINT)) AS side
  FROM quarters WINDOW c AS (PARTITION BY companyId)
),
chart AS (
  SELECT companyId, year, label, claims::DOUBLE AS claims, items::DOUBLE AS items, claims::DOUBLE / items::DOUBLE AS rate,
    all_claims::DOUBLE / all_items::DOUBLE AS centre,
    abs(sum(side) OVER (PARTITION BY companyId ORDER BY year, label ROWS 7 PRECEDING)) AS run
  FROM sides WHERE all_claims > 0
),
limited AS (SELECT *, greatest(centre - 3 * sqrt(centre / items), 0) AS lower, centre + 3 * sqrt(centre / items) AS upper FROM chart)
SELECT companyId, year, label, claims, items, rate, centre, lower, upper,
  CASE WHEN rate > upper THEN 'above' WHEN rate < lower THEN 'below' WHEN run = 8 THEN 'run' END AS signal
FROM limited
