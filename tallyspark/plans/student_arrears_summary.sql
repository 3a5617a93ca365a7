-- Arrears per student with name and class from the first unpaid row.
WITH u AS (SELECT * FROM bills WHERE unpaid_flag = 'Belum' AND student_id IS NOT NULL),
f AS (
  SELECT student_id, student_name, class_name,
    row_number() OVER (PARTITION BY student_id
      ORDER BY student_name NULLS LAST, month_order NULLS LAST, src_file, src_row) AS rn
  FROM u),
s AS (
  SELECT student_id, CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
  FROM u GROUP BY student_id)
SELECT s.student_id, f.student_name, COALESCE(f.class_name, ' ') AS class_name, s.outstanding
FROM s JOIN f ON f.student_id = s.student_id AND f.rn = 1
