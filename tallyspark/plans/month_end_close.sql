-- Figures per month and unit, apart for movements first exported over seven days after the month's end.
WITH exports AS (
  SELECT txn_raw, account_raw, party_raw, description_raw, debit_raw, credit_raw,
    MIN({'f': src_file, 'r': src_row}) AS first,
    MIN(try_strptime(NULLIF(regexp_extract(src_file, '([0-9]{8})', 1), ''), '%Y%m%d')::DATE) AS exported
  FROM ledger_export WHERE src_file IN (SELECT src_file FROM ledger) GROUP BY ALL),
m AS (
  SELECT d.*, COALESCE(exported > last_day(txn_date) + 7, false) AS late
  FROM distinct_movements d JOIN exports e ON d.src_file = e.first.f AND d.src_row = e.first.r
  WHERE txn_date IS NOT NULL)
SELECT strftime(txn_date, '%Y-%m') AS month, unit,
  COUNT(*) FILTER (NOT late) AS movements,
  COALESCE(SUM(debit) FILTER (NOT late), 0) AS debit,
  COALESCE(SUM(credit) FILTER (NOT late), 0) AS credit,
  COUNT(*) FILTER (late) AS late_movements,
  COALESCE(SUM(debit) FILTER (late), 0) AS late_debit,
  COALESCE(SUM(credit) FILTER (late), 0) AS late_credit
FROM m GROUP BY ALL
