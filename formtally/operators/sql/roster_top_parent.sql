-- Each roster ref's top parent and depth by walking parent links; NULL on or into a cycle.
WITH RECURSIVE latest AS (SELECT ref, arg_max(parent, line_no) AS p FROM roster GROUP BY ref),
links AS (SELECT ref, CASE WHEN p IN (SELECT ref FROM latest) THEN p END AS p FROM latest),
walk(ref, cur, depth, path) AS (
  SELECT ref, ref, 0, [ref] FROM links
  UNION ALL
  SELECT w.ref, l.p, w.depth + 1, list_append(w.path, l.p)
  FROM walk w JOIN links l ON l.ref = w.cur
  WHERE l.p IS NOT NULL AND NOT list_contains(w.path, l.p)
),
ends AS (SELECT ref, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY ref)
SELECT e.ref, CASE WHEN l.p IS NULL THEN e.cur END AS top_ref,
       CAST(CASE WHEN l.p IS NULL THEN e.depth END AS INTEGER) AS depth
FROM ends e JOIN links l ON l.ref = e.cur
