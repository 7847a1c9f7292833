-- Calendar quarters 2023 Q1..2024 Q4 with the RA and OZ rows dated in each.
WITH spine AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS ordinal, CAST(year(d) AS BIGINT) AS year,
         'Q' || CAST(quarter(d) AS VARCHAR) AS label
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-10-01', INTERVAL 3 MONTH)) AS d)
),
rows AS (SELECT period FROM form_ra UNION ALL SELECT period FROM form_oz),
counts AS (SELECT year(period) AS year, 'Q' || CAST(quarter(period) AS VARCHAR) AS label, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT s.ordinal, s.year, s.label, coalesce(c.n, 0) AS form_rows
FROM spine s LEFT JOIN counts c ON c.year = s.year AND c.label = s.label
