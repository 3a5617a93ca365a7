-- Credit per calendar month and account.
SELECT strftime(txn_date, '%Y-%m') AS month, account_code, account_name, unit, COUNT(*) AS movements,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3, 4
