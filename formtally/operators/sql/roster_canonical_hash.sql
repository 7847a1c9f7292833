-- Refs rewritten as plain integers when every ref is a 64-bit integer, else unchanged.
WITH ok AS (
  SELECT bool_and(regexp_full_match(ref, '[+-]?[0-9]+') AND TRY_CAST(ref AS BIGINT) IS NOT NULL) AS all_int FROM roster
)
SELECT line_no, CASE WHEN (SELECT all_int FROM ok) THEN CAST(CAST(ref AS BIGINT) AS VARCHAR) ELSE ref END AS ref
FROM roster
