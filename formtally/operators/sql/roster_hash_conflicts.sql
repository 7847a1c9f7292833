-- INNs with several refs and refs with several INNs (blank INNs ignored, INNs as integers).
WITH r AS (SELECT ref, TRY_CAST(trim(inn) AS BIGINT) AS v FROM roster WHERE regexp_matches(inn, '\S'))
SELECT 'inn' AS kind, CAST(v AS VARCHAR) AS value, count(DISTINCT ref) AS distinct_count, count(*) AS rows
FROM r WHERE v IS NOT NULL GROUP BY v HAVING count(DISTINCT ref) > 1
UNION ALL
SELECT 'ref', ref, count(DISTINCT v), count(*) FROM r GROUP BY ref HAVING count(DISTINCT v) > 1
