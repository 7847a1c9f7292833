-- Share of distinct submissions leaving each field NULL, per form and field.
SELECT 'RA' AS form, 'field2' AS field, count(*) AS rows, CAST(count(*) - count(field2) AS BIGINT) AS null_rows, (count(*) - count(field2)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field3' AS field, count(*) AS rows, CAST(count(*) - count(field3) AS BIGINT) AS null_rows, (count(*) - count(field3)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field4' AS field, count(*) AS rows, CAST(count(*) - count(field4) AS BIGINT) AS null_rows, (count(*) - count(field4)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field5' AS field, count(*) AS rows, CAST(count(*) - count(field5) AS BIGINT) AS null_rows, (count(*) - count(field5)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field6' AS field, count(*) AS rows, CAST(count(*) - count(field6) AS BIGINT) AS null_rows, (count(*) - count(field6)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field7' AS field, count(*) AS rows, CAST(count(*) - count(field7) AS BIGINT) AS null_rows, (count(*) - count(field7)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field8' AS field, count(*) AS rows, CAST(count(*) - count(field8) AS BIGINT) AS null_rows, (count(*) - count(field8)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field9' AS field, count(*) AS rows, CAST(count(*) - count(field9) AS BIGINT) AS null_rows, (count(*) - count(field9)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field10' AS field, count(*) AS rows, CAST(count(*) - count(field10) AS BIGINT) AS null_rows, (count(*) - count(field10)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field11' AS field, count(*) AS rows, CAST(count(*) - count(field11) AS BIGINT) AS null_rows, (count(*) - count(field11)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field12' AS field, count(*) AS rows, CAST(count(*) - count(field12) AS BIGINT) AS null_rows, (count(*) - count(field12)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field13' AS field, count(*) AS rows, CAST(count(*) - count(field13) AS BIGINT) AS null_rows, (count(*) - count(field13)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field14' AS field, count(*) AS rows, CAST(count(*) - count(field14) AS BIGINT) AS null_rows, (count(*) - count(field14)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field18' AS field, count(*) AS rows, CAST(count(*) - count(field18) AS BIGINT) AS null_rows, (count(*) - count(field18)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field19' AS field, count(*) AS rows, CAST(count(*) - count(field19) AS BIGINT) AS null_rows, (count(*) - count(field19)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field20' AS field, count(*) AS rows, CAST(count(*) - count(field20) AS BIGINT) AS null_rows, (count(*) - count(field20)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field21' AS field, count(*) AS rows, CAST(count(*) - count(field21) AS BIGINT) AS null_rows, (count(*) - count(field21)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field22' AS field, count(*) AS rows, CAST(count(*) - count(field22) AS BIGINT) AS null_rows, (count(*) - count(field22)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field23' AS field, count(*) AS rows, CAST(count(*) - count(field23) AS BIGINT) AS null_rows, (count(*) - count(field23)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field24' AS field, count(*) AS rows, CAST(count(*) - count(field24) AS BIGINT) AS null_rows, (count(*) - count(field24)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field25' AS field, count(*) AS rows, CAST(count(*) - count(field25) AS BIGINT) AS null_rows, (count(*) - count(field25)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field34' AS field, count(*) AS rows, CAST(count(*) - count(field34) AS BIGINT) AS null_rows, (count(*) - count(field34)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field161' AS field, count(*) AS rows, CAST(count(*) - count(field161) AS BIGINT) AS null_rows, (count(*) - count(field161)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field162' AS field, count(*) AS rows, CAST(count(*) - count(field162) AS BIGINT) AS null_rows, (count(*) - count(field162)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'RA' AS form, 'field341' AS field, count(*) AS rows, CAST(count(*) - count(field341) AS BIGINT) AS null_rows, (count(*) - count(field341)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_ra)
UNION ALL
SELECT 'OZ' AS form, 'field7' AS field, count(*) AS rows, CAST(count(*) - count(field7) AS BIGINT) AS null_rows, (count(*) - count(field7)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_oz)
UNION ALL
SELECT 'OZ' AS form, 'field13' AS field, count(*) AS rows, CAST(count(*) - count(field13) AS BIGINT) AS null_rows, (count(*) - count(field13)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_oz)
UNION ALL
SELECT 'RCP' AS form, 'field1' AS field, count(*) AS rows, CAST(count(*) - count(field1) AS BIGINT) AS null_rows, (count(*) - count(field1)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field2' AS field, count(*) AS rows, CAST(count(*) - count(field2) AS BIGINT) AS null_rows, (count(*) - count(field2)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field7' AS field, count(*) AS rows, CAST(count(*) - count(field7) AS BIGINT) AS null_rows, (count(*) - count(field7)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field8' AS field, count(*) AS rows, CAST(count(*) - count(field8) AS BIGINT) AS null_rows, (count(*) - count(field8)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field9' AS field, count(*) AS rows, CAST(count(*) - count(field9) AS BIGINT) AS null_rows, (count(*) - count(field9)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field10' AS field, count(*) AS rows, CAST(count(*) - count(field10) AS BIGINT) AS null_rows, (count(*) - count(field10)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
UNION ALL
SELECT 'RCP' AS form, 'field131' AS field, count(*) AS rows, CAST(count(*) - count(field131) AS BIGINT) AS null_rows, (count(*) - count(field131)) / count(*) AS null_share FROM (SELECT DISTINCT * FROM form_rcp)
