-- The company register as minimal-dialect CSV lines, header first.
WITH q AS (
  SELECT CAST(id AS VARCHAR) AS a, name AS b, inn AS c FROM companies
)
SELECT 'id,name,inn' AS line
UNION ALL
SELECT concat_ws(',',
  coalesce(CASE WHEN regexp_matches(a, '[,"\r\n]') THEN '"' || replace(a, '"', '""') || '"' ELSE a END, ''),
  coalesce(CASE WHEN regexp_matches(b, '[,"\r\n]') THEN '"' || replace(b, '"', '""') || '"' ELSE b END, ''),
  coalesce(CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE c END, ''))
FROM q
