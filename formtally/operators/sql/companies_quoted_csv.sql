-- The company register as fully quoted lines: backslash escapes, NULL as \N.
SELECT concat_ws(',',
  coalesce('"' || replace(replace(CAST(id AS VARCHAR), '\', '\\'), '"', '\"') || '"', '\N'),
  coalesce('"' || replace(replace(name, '\', '\\'), '"', '\"') || '"', '\N'),
  coalesce('"' || replace(replace(inn, '\', '\\'), '"', '\"') || '"', '\N')) AS line
FROM companies
