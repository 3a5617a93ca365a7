-- The minimart's movements, amounts and buyers per day.
SELECT txn_date, COUNT(*) AS movements,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)) AS debit,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit,
  COUNT(DISTINCT holder_name) AS buyers
FROM ledger WHERE user_name = 'MINIMART CAHAYA ILMU' AND txn_date IS NOT NULL
GROUP BY txn_date
