-- Wallet top-ups, withdrawals and net change per holder.
SELECT holder_name, COUNT(*) AS movements,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS top_ups,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)) AS withdrawals,
  CAST(COALESCE(SUM(credit), 0) - COALESCE(SUM(debit), 0) AS DECIMAL(38,2)) AS net,
  MIN(txn_date) AS first_date, MAX(txn_date) AS last_date
FROM ledger
WHERE holder_name IS NOT NULL AND category IN ('DOMPET PENDIDIKAN', 'TOP UP', 'SALDO')
GROUP BY holder_name
