-- Rows per bill title and status word, numbered in source order.
WITH m AS (
  SELECT b.*, s.status
  FROM bills b CROSS JOIN (VALUES ('Lunas'), ('Belum')) AS s(status)
  WHERE b.bill_name IS NOT NULL AND (b.paid_flag = s.status OR b.unpaid_flag = s.status))
SELECT bill_name, status,
  CAST(row_number() OVER (PARTITION BY bill_name, status ORDER BY src_file, src_row) AS INTEGER) AS row_no,
  student_name, student_id, paid, outstanding
FROM m
