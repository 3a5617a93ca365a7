-- Rows of the newest workbook holding each bill, exact repeats collapsed.
WITH d AS (SELECT DISTINCT * FROM bills),
l AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM d GROUP BY ALL)
SELECT d.* FROM d JOIN l
  ON d.student_id IS NOT DISTINCT FROM l.student_id AND d.bill_name IS NOT DISTINCT FROM l.bill_name
 AND d.bill_date IS NOT DISTINCT FROM l.bill_date AND d.src_file = l.m
