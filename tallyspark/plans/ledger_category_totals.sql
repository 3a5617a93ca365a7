-- Debit and credit per account category and unit.
SELECT category, unit, COUNT(*) AS movements,
  CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)) AS debit,
  CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger GROUP BY category, unit
