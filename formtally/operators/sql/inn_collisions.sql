-- All-digit INNs (as integers) held by two or more companies.
SELECT CAST(inn AS BIGINT) AS inn, count(*) AS companies, list_sort(list(id)) AS ids
FROM companies WHERE regexp_full_match(inn, '[0-9]+')
GROUP BY CAST(inn AS BIGINT) HAVING count(*) > 1
