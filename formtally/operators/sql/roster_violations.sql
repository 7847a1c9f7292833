-- Roster rows breaking the strict load rules, one per row and rule.
WITH r AS (
  SELECT line_no, ref, inn,
    CASE WHEN regexp_full_match(trim(inn, E' \t\n\r\f\v'), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(inn, E' \t\n\r\f\v') AS BIGINT) END AS v
  FROM roster
)
SELECT line_no, 'inn_invalid' AS reason, ref, inn FROM r WHERE v IS NULL
UNION ALL
SELECT line_no, 'inn_repeated', ref, inn FROM r WHERE v IN (SELECT v FROM r WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)
UNION ALL
SELECT line_no, 'ref_invalid', ref, inn FROM r WHERE ref IS NULL OR length(ref) = 0 OR length(ref) > 255
