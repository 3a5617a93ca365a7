-- Workbooks holding at least one malformed movement time.
SELECT src_file,
  SUM(CASE WHEN bad THEN 1 ELSE 0 END) AS bad_rows,
  MIN(CASE WHEN bad THEN src_row END) AS first_bad_row,
  COUNT(*) AS total_rows
FROM (
  SELECT src_file, src_row,
    txn_raw IS NOT NULL
      AND (NOT regexp_matches(txn_raw, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
           OR try_strptime(txn_raw, '%d-%m-%Y %H:%M') IS NULL) AS bad
  FROM ledger_export)
GROUP BY src_file
HAVING SUM(CASE WHEN bad THEN 1 ELSE 0 END) > 0
