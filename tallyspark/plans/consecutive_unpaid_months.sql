-- Runs of three or more consecutive unpaid tuition months per student and academic year.
WITH d AS (SELECT DISTINCT * FROM bills),
l AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM d GROUP BY ALL),
c AS (
  SELECT d.* FROM d JOIN l
    ON d.student_id IS NOT DISTINCT FROM l.student_id AND d.bill_name IS NOT DISTINCT FROM l.bill_name
   AND d.bill_date IS NOT DISTINCT FROM l.bill_date AND d.src_file = l.m),
named AS (
  SELECT * REPLACE (list_position(['JULI', 'AGUSTUS', 'SEPTEMBER', 'OKTOBER', 'NOVEMBER', 'DESEMBER', 'JANUARI', 'FEBRUARI',
      'MARET', 'APRIL', 'MEI', 'JUNI'], regexp_extract(upper(bill_name),
      'JULI|AGUSTUS|SEPTEMBER|OKTOBER|NOVEMBER|DESEMBER|JANUARI|FEBRUARI|MARET|APRIL|MEI|JUNI')) AS month_order)
  FROM c),
m AS (
  SELECT student_id, academic_year, CAST(month_order AS INTEGER) AS m, COALESCE(SUM(outstanding), 0) AS owed
  FROM named
  WHERE category = 'SPP' AND unpaid_flag = 'Belum' AND student_id IS NOT NULL
    AND academic_year IS NOT NULL AND month_order IS NOT NULL
  GROUP BY 1, 2, 3),
i AS (SELECT *, m - row_number() OVER (PARTITION BY student_id, academic_year ORDER BY m) AS isl FROM m)
SELECT student_id, academic_year, lpad(CAST(MIN(m) AS VARCHAR), 2, '0') AS first_month,
  lpad(CAST(MAX(m) AS VARCHAR), 2, '0') AS last_month, COUNT(*) AS months,
  CAST(SUM(owed) AS DECIMAL(38,2)) AS outstanding
FROM i GROUP BY student_id, academic_year, isl HAVING COUNT(*) >= 3
