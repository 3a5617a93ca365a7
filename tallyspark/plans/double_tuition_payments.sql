-- Tuition payments equal to another of the last seven days, every movement counted once.
WITH paid AS (
  SELECT src_file, src_row, txn_date, holder_name, account_code, credit FROM distinct_movements
  WHERE category = 'SPP' AND credit > 0 AND txn_date IS NOT NULL AND account_code IS NOT NULL AND holder_name <> 'YPCI')
SELECT a.src_file, a.src_row, a.txn_date, a.holder_name, a.account_code, a.credit, MAX(b.txn_date) AS previous_date
FROM paid a JOIN paid b
  ON a.holder_name = b.holder_name AND a.account_code = b.account_code AND a.credit = b.credit
 AND b.txn_date >= a.txn_date - 7 AND (b.txn_date, b.src_file, b.src_row) < (a.txn_date, a.src_file, a.src_row)
GROUP BY ALL
