-- One row per bill and change of its state from workbook to workbook.
WITH states AS (
  SELECT student_id, bill_name, bill_date, src_file,
    CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total,
    CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
    CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding,
    CAST(COALESCE(SUM(outstanding) FILTER (unpaid_flag = 'Belum'), 0) AS DECIMAL(38,2)) AS arrears
  FROM (SELECT DISTINCT * FROM bills)
  GROUP BY student_id, bill_name, bill_date, src_file),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id, bill_name, bill_date ORDER BY src_file) AS n FROM states),
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b
    ON a.student_id IS NOT DISTINCT FROM b.student_id AND a.bill_name IS NOT DISTINCT FROM b.bill_name
   AND a.bill_date IS NOT DISTINCT FROM b.bill_date AND a.n = b.n + 1
  WHERE b.n IS NULL OR (a.total, a.paid, a.outstanding, a.arrears) <> (b.total, b.paid, b.outstanding, b.arrears))
SELECT student_id, bill_name, bill_date,
  ROW_NUMBER() OVER w AS version, src_file AS valid_from, LEAD(src_file) OVER w AS valid_to,
  total, paid, outstanding, arrears
FROM starts WINDOW w AS (PARTITION BY student_id, bill_name, bill_date ORDER BY src_file)
