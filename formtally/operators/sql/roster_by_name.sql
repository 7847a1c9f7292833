-- Roster lines split as CSV, ref and INN taken from the columns headed Ссылка and ИНН.
WITH first AS (SELECT min(line_no) AS n FROM roster_lines),
split AS (
  SELECT line_no,
    list_transform(regexp_extract_all(',' || regexp_replace(line, '^\x{FEFF}', ''), ',("(?:[^"]|"")*"|[^,"]*)', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS f
  FROM roster_lines
),
header AS (SELECT f FROM split WHERE line_no = (SELECT n FROM first))
SELECT s.line_no,
  s.f[list_position((SELECT f FROM header), 'Ссылка')] AS ref,
  s.f[list_position((SELECT f FROM header), 'ИНН')] AS inn
FROM split s JOIN roster_lines l USING (line_no)
WHERE s.line_no <> (SELECT n FROM first) AND regexp_matches(l.line, '\S')
