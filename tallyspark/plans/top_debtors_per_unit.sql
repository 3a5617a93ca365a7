-- The ten largest unpaid totals per unit.
WITH r AS (
  SELECT * FROM bills WHERE unpaid_flag = 'Belum' AND unit IS NOT NULL AND student_id IS NOT NULL),
s AS (
  SELECT unit, student_id, CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
  FROM r GROUP BY unit, student_id),
n AS (
  SELECT unit, student_id, student_name FROM (
    SELECT unit, student_id, student_name,
      row_number() OVER (PARTITION BY unit, student_id ORDER BY src_file, src_row) AS rn FROM r)
  WHERE rn = 1),
k AS (
  SELECT s.unit, s.student_id, n.student_name, s.outstanding,
    row_number() OVER (PARTITION BY s.unit ORDER BY s.outstanding DESC, s.student_id) AS rk
  FROM s JOIN n ON n.unit = s.unit AND n.student_id = s.student_id)
SELECT unit, CAST(rk AS INTEGER) AS rank, student_id, student_name, outstanding FROM k WHERE rk <= 10
