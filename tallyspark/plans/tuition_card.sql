-- Outstanding tuition per student, academic year and month, bills in their current state.
WITH cleaned AS (SELECT DISTINCT * REPLACE (regexp_replace(student_id, '\.0$', '') AS student_id) FROM bills),
latest AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS src_file FROM cleaned GROUP BY ALL),
tuition AS (
  SELECT c.*, COALESCE(
    CASE upper(regexp_extract(c.bill_name,
      '(?i)(JULI|AGUSTUS|SEPTEMBER|OKTOBER|NOVEMBER|DESEMBER|JANUARI|FEBRUARI|MARET|APRIL|MEI|JUNI)', 1))
      WHEN 'JULI' THEN 7
      WHEN 'AGUSTUS' THEN 8
      WHEN 'SEPTEMBER' THEN 9
      WHEN 'OKTOBER' THEN 10
      WHEN 'NOVEMBER' THEN 11
      WHEN 'DESEMBER' THEN 12
      WHEN 'JANUARI' THEN 1
      WHEN 'FEBRUARI' THEN 2
      WHEN 'MARET' THEN 3
      WHEN 'APRIL' THEN 4
      WHEN 'MEI' THEN 5
      WHEN 'JUNI' THEN 6 END,
    month(c.bill_date)) AS m
  FROM cleaned c JOIN latest l
    ON c.student_id = l.student_id AND c.bill_name IS NOT DISTINCT FROM l.bill_name
   AND c.bill_date IS NOT DISTINCT FROM l.bill_date AND c.src_file = l.src_file
  WHERE c.category = 'SPP'),
cards AS (
  SELECT student_id, academic_year,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 7) AS jul,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 8) AS aug,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 9) AS sep,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 10) AS oct,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 11) AS nov,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 12) AS dec,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 1) AS jan,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 2) AS feb,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 3) AS mar,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 4) AS apr,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 5) AS may,
    SUM(COALESCE(outstanding, 0)) FILTER (m = 6) AS jun,
    COUNT(*) AS bills, COALESCE(SUM(outstanding), 0) AS outstanding
  FROM tuition GROUP BY ALL),
names AS (
  SELECT student_id, trim(student_name) AS student_name FROM (SELECT * REPLACE (regexp_replace(student_id, '\.0$', '') AS student_id) FROM bills) WHERE student_name IS NOT NULL GROUP BY student_id, trim(student_name)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY COUNT(*) DESC, trim(student_name)) = 1),
places AS (
  SELECT student_id, unit, class_name FROM cleaned WHERE unit IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY bill_date DESC NULLS LAST, src_file DESC, src_row DESC) = 1)
SELECT student_id, academic_year, student_name, unit, class_name,
  jul, aug, sep, oct, nov, dec, jan, feb, mar, apr, may, jun, bills, outstanding
FROM cards LEFT JOIN names USING (student_id) LEFT JOIN places USING (student_id)
