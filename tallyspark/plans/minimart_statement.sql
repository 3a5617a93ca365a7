-- The minimart user's movements, then a total row that is always present.
WITH lines AS (
  SELECT strftime(txn_date, '%d-%m-%Y') AS txn_date, holder_name,
    CAST(debit AS DECIMAL(38,2)) AS debit, CAST(credit AS DECIMAL(38,2)) AS credit,
    false AS is_total, src_file, src_row
  FROM ledger WHERE user_name = 'MINIMART CAHAYA ILMU' AND txn_date IS NOT NULL)
SELECT * FROM lines
UNION ALL
SELECT 'Total', '', CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)), CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)),
  true, NULL, NULL FROM lines
