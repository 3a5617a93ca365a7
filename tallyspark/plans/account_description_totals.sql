-- Positive credit per description and unit for every named account.
SELECT description, unit, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
FROM ledger
WHERE unit IN ('SDIT', 'TKAE', 'TKAS', 'PKBM') AND txn_date IS NOT NULL
  AND account_name IS NOT NULL AND description IS NOT NULL
GROUP BY description, unit
HAVING COALESCE(SUM(credit), 0) > 0
ORDER BY unit, description
