-- Roster lines after the first, split as CSV; ref is the 2nd field and INN the 6th.
WITH body AS (
  SELECT line_no, line FROM roster_lines
  WHERE line_no <> (SELECT min(line_no) FROM roster_lines) AND regexp_matches(line, '\S')
), f AS (
  SELECT line_no, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw FROM body
)
SELECT line_no,
  CASE WHEN raw[2] LIKE '"%' THEN replace(raw[2][2:-2], '""', '"') ELSE raw[2] END AS ref,
  CASE WHEN raw[6] LIKE '"%' THEN replace(raw[6][2:-2], '""', '"') ELSE raw[6] END AS inn
FROM f
