-- Per workbook: rows, repeats within it and rows also found in another workbook.
SELECT 'bill_export' AS "table", f.src_file, f.rows, f.rows - f.d AS repeated_rows,
  CAST(COALESCE(x.n, 0) AS BIGINT) AS cross_file_rows
FROM (SELECT src_file, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS d
      FROM (SELECT src_file, src_row, student_id, student_name, tags, bill_name, bill_date_raw, due_date_raw, payment_raw, total_raw, paid_raw, outstanding_raw, paid_flag, unpaid_flag, COUNT(*) AS c FROM bill_export GROUP BY ALL) GROUP BY src_file) f
LEFT JOIN (
  SELECT src_file, SUM(n) AS n FROM (
    SELECT src_file, n, COUNT(*) OVER (PARTITION BY student_id, student_name, tags, bill_name, bill_date_raw, due_date_raw, payment_raw, total_raw, paid_raw, outstanding_raw, paid_flag, unpaid_flag) AS files
    FROM (SELECT src_file, student_id, student_name, tags, bill_name, bill_date_raw, due_date_raw, payment_raw, total_raw, paid_raw, outstanding_raw, paid_flag, unpaid_flag, COUNT(*) AS n FROM bill_export GROUP BY ALL))
  WHERE files >= 2 GROUP BY src_file) x ON x.src_file = f.src_file
UNION ALL
SELECT 'ledger_export' AS "table", f.src_file, f.rows, f.rows - f.d AS repeated_rows,
  CAST(COALESCE(x.n, 0) AS BIGINT) AS cross_file_rows
FROM (SELECT src_file, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS d
      FROM (SELECT src_file, src_row, txn_raw, account_raw, party_raw, description_raw, debit_raw, credit_raw, COUNT(*) AS c FROM ledger_export GROUP BY ALL) GROUP BY src_file) f
LEFT JOIN (
  SELECT src_file, SUM(n) AS n FROM (
    SELECT src_file, n, COUNT(*) OVER (PARTITION BY txn_raw, account_raw, party_raw, description_raw, debit_raw, credit_raw) AS files
    FROM (SELECT src_file, txn_raw, account_raw, party_raw, description_raw, debit_raw, credit_raw, COUNT(*) AS n FROM ledger_export GROUP BY ALL))
  WHERE files >= 2 GROUP BY src_file) x ON x.src_file = f.src_file
