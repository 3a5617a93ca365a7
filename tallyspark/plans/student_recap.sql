-- Every bill of each student in category and month order.
WITH s AS (SELECT * FROM bills WHERE student_id IS NOT NULL),
n AS (
  SELECT student_id, student_name AS first_name FROM (
    SELECT student_id, student_name,
      row_number() OVER (PARTITION BY student_id ORDER BY src_file, src_row) AS rn FROM s)
  WHERE rn = 1)
SELECT s.student_id, n.first_name AS student_name,
  CAST(row_number() OVER (PARTITION BY s.student_id
    ORDER BY category_code NULLS LAST, month_order NULLS LAST, src_file, src_row) AS INTEGER) AS row_no,
  bill_name, total, paid, outstanding, strftime(payment_date, '%d-%m-%Y') AS payment_date
FROM s JOIN n ON n.student_id = s.student_id
