-- Ledger holders by name and unit with the students of that name, those of the unit first.
WITH register AS (
WITH b AS (SELECT * REPLACE (regexp_replace(student_id, '\.0$', '') AS student_id) FROM bills WHERE student_id IS NOT NULL),
names AS (
  SELECT student_id, name FROM (
    SELECT student_id, trim(student_name) AS name, COUNT(*) AS n FROM b WHERE student_name IS NOT NULL GROUP BY ALL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY n DESC, name) = 1),
places AS (
  SELECT student_id, unit, class_name FROM b WHERE unit IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY bill_date DESC NULLS LAST, src_file DESC, src_row DESC) = 1)
SELECT student_id, names.name AS student_name, places.unit, places.class_name, first_billed, last_billed
FROM (SELECT student_id, MIN(bill_date) AS first_billed, MAX(bill_date) AS last_billed FROM b GROUP BY student_id)
LEFT JOIN names USING (student_id) LEFT JOIN places USING (student_id)),
h AS (SELECT upper(trim(holder_name)) AS name_key, unit, COUNT(*) AS movements FROM ledger WHERE holder_name IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT h.*, r.student_id AS candidate, r.unit IS NOT DISTINCT FROM h.unit AS near
  FROM h LEFT JOIN register r ON upper(trim(r.student_name)) = h.name_key),
kept AS (
  SELECT * FROM pairs
  QUALIFY near OR NOT COALESCE(bool_or(near AND candidate IS NOT NULL) OVER (PARTITION BY name_key, unit), FALSE)),
found AS (
  SELECT name_key, unit, movements, COALESCE(list(candidate ORDER BY candidate) FILTER (candidate IS NOT NULL), []) AS candidates
  FROM kept GROUP BY ALL)
SELECT name_key, unit, movements,
  CASE len(candidates) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
  CASE WHEN len(candidates) = 1 THEN candidates[1] END AS student_id, candidates
FROM found
