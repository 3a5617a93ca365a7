-- Printable minimart statement lines for the ledger's whole date span.
WITH span AS (SELECT MIN(txn_date) AS s, MAX(txn_date) AS e FROM ledger),
lines AS (
  SELECT strftime(txn_date, '%d-%m-%Y') AS txn_date, holder_name,
    CAST(debit AS DECIMAL(38,2)) AS debit, CAST(credit AS DECIMAL(38,2)) AS credit,
    false AS is_total, src_file, src_row
  FROM ledger WHERE user_name = 'MINIMART CAHAYA ILMU' AND txn_date IS NOT NULL),
stmt AS (
  SELECT * FROM lines
  UNION ALL
  SELECT 'Total', '', CAST(COALESCE(SUM(debit), 0) AS DECIMAL(38,2)), CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)),
    true, NULL, NULL FROM lines)
SELECT 'Transaksi Minimart Periode ' || strftime(span.s, '%d %B %Y') || ' - ' || strftime(span.e, '%d %B %Y') AS title,
  CAST(row_number() OVER (ORDER BY is_total, src_file NULLS LAST, src_row NULLS LAST) AS INTEGER) AS line_no,
  COALESCE(txn_date, '') AS txn_date, COALESCE(holder_name, '') AS holder_name,
  COALESCE(replace(format('{:,}', CAST(round_even(debit, 0) AS BIGINT)), ',', '.'), '') AS debit,
  COALESCE(replace(format('{:,}', CAST(round_even(credit, 0) AS BIGINT)), ',', '.'), '') AS credit
FROM stmt CROSS JOIN span
