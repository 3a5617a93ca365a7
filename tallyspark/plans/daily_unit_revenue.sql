-- Movements, debit and credit per day and unit.
SELECT txn_date, unit, COUNT(*) AS movements,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)) AS debit,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger WHERE txn_date IS NOT NULL GROUP BY txn_date, unit
