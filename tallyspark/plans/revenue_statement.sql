-- Movements whose description has a positive total, then one total row.
WITH sel AS (
  SELECT * FROM ledger
  WHERE unit IN ('SDIT', 'TKAE', 'TKAS', 'PKBM') AND txn_date IS NOT NULL AND account_name IS NOT NULL),
pos AS (
  SELECT description FROM sel WHERE description IS NOT NULL
  GROUP BY description, unit HAVING COALESCE(SUM(credit), 0) > 0),
lines AS (
  SELECT strftime(txn_date, '%d-%m-%Y') AS txn_date, holder_name, unit, description,
    CAST(credit AS DECIMAL(38,2)) AS credit, false AS is_total, src_file, src_row
  FROM sel WHERE description IN (SELECT description FROM pos))
SELECT * FROM lines
UNION ALL
SELECT 'Total', '', '', '', CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)), true, NULL, NULL
FROM lines HAVING COUNT(*) > 0
