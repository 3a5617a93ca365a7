-- Credit per account and unit over the whole span, the four units only.
SELECT account_code, account_name, unit, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger
WHERE unit IN ('SDIT', 'TKAE', 'TKAS', 'PKBM') AND txn_date IS NOT NULL
  AND account_code IS NOT NULL AND account_name IS NOT NULL
GROUP BY account_code, account_name, unit
ORDER BY unit, account_code, account_name
