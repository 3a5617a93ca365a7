-- Each unpaid bill, numbered per student.
SELECT student_id,
  CAST(row_number() OVER (PARTITION BY student_id
    ORDER BY student_name NULLS LAST, month_order NULLS LAST, src_file, src_row) AS INTEGER) AS row_no,
  bill_name, total, paid, outstanding
FROM bills WHERE unpaid_flag = 'Belum' AND student_id IS NOT NULL
