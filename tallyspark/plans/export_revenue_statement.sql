-- Printable revenue statement lines for the ledger's whole date span.
WITH span AS (SELECT MIN(txn_date) AS s, MAX(txn_date) AS e FROM ledger),
sel AS (
  SELECT * FROM ledger
  WHERE unit IN ('SDIT', 'TKAE', 'TKAS', 'PKBM') AND txn_date IS NOT NULL AND account_name IS NOT NULL),
pos AS (
  SELECT description FROM sel WHERE description IS NOT NULL
  GROUP BY description, unit HAVING COALESCE(SUM(credit), 0) > 0),
lines AS (
  SELECT strftime(txn_date, '%d-%m-%Y') AS txn_date, holder_name, unit, description,
    CAST(credit AS DECIMAL(38,2)) AS credit, false AS is_total, src_file, src_row
  FROM sel WHERE description IN (SELECT description FROM pos)),
stmt AS (
  SELECT * FROM lines
  UNION ALL
  SELECT 'Total', '', '', '', CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)), true, NULL, NULL
  FROM lines HAVING COUNT(*) > 0)
SELECT 'Pendapatan Periode ' || strftime(span.s, '%d %B %Y') || ' - ' || strftime(span.e, '%d %B %Y') AS title,
  CAST(row_number() OVER (ORDER BY is_total, src_file NULLS LAST, src_row NULLS LAST) AS INTEGER) AS line_no,
  COALESCE(txn_date, '') AS txn_date, COALESCE(holder_name, '') AS holder_name,
  COALESCE(unit, '') AS unit, COALESCE(description, '') AS description,
  COALESCE(replace(format('{:,}', CAST(round_even(credit, 0) AS BIGINT)), ',', '.'), '') AS credit
FROM stmt CROSS JOIN span
