-- Per integer INN (blank INNs dropped), the ref and line_no of its latest roster row.
SELECT CAST(trim(inn) AS BIGINT) AS inn, arg_max(ref, line_no) AS ref, max(line_no) AS line_no
FROM roster WHERE regexp_matches(inn, '\S')
GROUP BY 1
