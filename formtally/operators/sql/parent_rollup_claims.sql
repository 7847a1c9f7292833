-- RA field13 per top parent and labelled quarter over companies matched by the top ref or refs under it.
WITH RECURSIVE latest AS (SELECT ref, arg_max(parent, line_no) AS p FROM roster GROUP BY ref),
links AS (SELECT ref, CASE WHEN p IN (SELECT ref FROM latest) THEN p END AS p FROM latest),
walk(ref, cur, depth, path) AS (
  SELECT ref, ref, 0, [ref] FROM links
  UNION ALL
  SELECT w.ref, l.p, w.depth + 1, list_append(w.path, l.p)
  FROM walk w JOIN links l ON l.ref = w.cur
  WHERE l.p IS NOT NULL AND NOT list_contains(w.path, l.p)
),
ends AS (SELECT ref, arg_max(cur, depth) AS cur FROM walk GROUP BY ref),
tops AS (SELECT e.ref, e.cur AS top_ref FROM ends e JOIN links l ON l.ref = e.cur WHERE l.p IS NULL),
ref_inn AS (SELECT DISTINCT ref, TRY_CAST(trim(inn) AS BIGINT) AS inn FROM roster WHERE regexp_matches(inn, '\S')),
comp AS (SELECT id, CAST(inn AS BIGINT) AS inn FROM companies WHERE regexp_full_match(inn, '[0-9]+')),
members AS (
  SELECT DISTINCT t.top_ref, c.id FROM tops t JOIN ref_inn r ON r.ref = t.ref JOIN comp c ON c.inn = r.inn
)
SELECT m.top_ref, CAST(year(f.period) AS BIGINT) AS year,
       CASE month(f.period) WHEN 3 THEN 'Q1' WHEN 6 THEN 'Q2' WHEN 9 THEN 'Q3' WHEN 12 THEN 'Q4' END AS label,
       CAST(sum(f.field13) AS DOUBLE) AS claims
FROM members m JOIN form_ra f ON f.companyId = m.id
WHERE month(f.period) IN (3, 6, 9, 12)
GROUP BY 1, 2, 3
