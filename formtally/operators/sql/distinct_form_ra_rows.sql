-- Each RA submission once.
SELECT DISTINCT * FROM form_ra
