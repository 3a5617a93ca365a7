-- One record per student number: usual name, latest unit and class, billing span.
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
LEFT JOIN names USING (student_id) LEFT JOIN places USING (student_id)
