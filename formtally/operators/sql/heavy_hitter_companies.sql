-- Companies filing at least 1% of all RA rows, with their row counts.
SELECT companyId, count(*) AS rows_estimate FROM form_ra
GROUP BY companyId HAVING count(*) >= 0.01 * (SELECT count(*) FROM form_ra)
