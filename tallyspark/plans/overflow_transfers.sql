-- Overflow moved to the foundation, per month and unit.
SELECT strftime(txn_date, '%Y-%m') AS month, unit, COUNT(*) AS movements,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger WHERE contains(upper(description), 'OVERFLOW') AND holder_name = 'YPCI'
GROUP BY 1, 2
