-- Each holder's balance after every movement.
WITH d AS (
  SELECT holder_name, txn_date, src_file, src_row,
    CAST(COALESCE(credit, 0) - COALESCE(debit, 0) AS DECIMAL(38,2)) AS delta
  FROM ledger WHERE holder_name IS NOT NULL)
SELECT holder_name,
  row_number() OVER w AS seq, txn_date, src_file, src_row, delta,
  CAST(SUM(delta) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance
FROM d
WINDOW w AS (PARTITION BY holder_name ORDER BY txn_date NULLS LAST, src_file, src_row)
