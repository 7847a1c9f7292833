-- Company INNs that are not 10 or 12 digits, or fail the check digits.
WITH d AS (
  SELECT id, inn, regexp_full_match(coalesce(inn, ''), '[0-9]{10}|[0-9]{12}') AS fmt FROM companies
), c AS (
  SELECT *,
    CASE WHEN NOT fmt THEN NULL
         WHEN length(inn) = 10 THEN
           ((2*CAST(inn[1] AS INT) + 4*CAST(inn[2] AS INT) + 10*CAST(inn[3] AS INT) + 3*CAST(inn[4] AS INT)
             + 5*CAST(inn[5] AS INT) + 9*CAST(inn[6] AS INT) + 4*CAST(inn[7] AS INT) + 6*CAST(inn[8] AS INT)
             + 8*CAST(inn[9] AS INT)) % 11) % 10 = CAST(inn[10] AS INT)
         ELSE
           ((7*CAST(inn[1] AS INT) + 2*CAST(inn[2] AS INT) + 4*CAST(inn[3] AS INT) + 10*CAST(inn[4] AS INT)
             + 3*CAST(inn[5] AS INT) + 5*CAST(inn[6] AS INT) + 9*CAST(inn[7] AS INT) + 4*CAST(inn[8] AS INT)
             + 6*CAST(inn[9] AS INT) + 8*CAST(inn[10] AS INT)) % 11) % 10 = CAST(inn[11] AS INT)
           AND ((3*CAST(inn[1] AS INT) + 7*CAST(inn[2] AS INT) + 2*CAST(inn[3] AS INT) + 4*CAST(inn[4] AS INT)
             + 10*CAST(inn[5] AS INT) + 3*CAST(inn[6] AS INT) + 5*CAST(inn[7] AS INT) + 9*CAST(inn[8] AS INT)
             + 4*CAST(inn[9] AS INT) + 6*CAST(inn[10] AS INT) + 8*CAST(inn[11] AS INT)) % 11) % 10 = CAST(inn[12] AS INT)
    END AS ok
  FROM d
)
SELECT id, inn, CASE WHEN NOT fmt THEN 'format' ELSE 'checksum' END AS reason
FROM c WHERE NOT fmt OR NOT ok
