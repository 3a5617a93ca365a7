-- Normalized ledger computed in plain SQL (DuckDB dialect) from ledger_export,
-- leaving out every workbook that holds a malformed movement time.
SELECT src_file, src_row,
  CASE WHEN regexp_matches(txn_raw, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
    THEN try_strptime(txn_raw, '%d-%m-%Y %H:%M')::DATE END AS txn_date,
  NULLIF(regexp_extract(account_raw, '(.+),', 1), '') AS account_code,
  account_name,
  NULLIF(regexp_extract(account_name,
    '(INFAQ|DOMPET PENDIDIKAN|SPP|BKS|SERAGAM|JEMPUTAN|BIAYA MASUK|TOP UP|SALDO|POOLING|PENAMPUNGAN|PEMBELIAN)', 1), '')
    AS category,
  CASE regexp_extract(account_name, '(?i)(SDIT CAHAYA ILMU|TKIT MELATI|TKIT CAHAYA ILMU|PKBM CAHAYA ILMU)', 1)
    WHEN 'SDIT CAHAYA ILMU' THEN 'SDIT' WHEN 'TKIT MELATI' THEN 'TKAE'
    WHEN 'TKIT CAHAYA ILMU' THEN 'TKAS' WHEN 'PKBM CAHAYA ILMU' THEN 'PKBM' END AS unit,
  NULLIF(regexp_extract(party_raw, '(.+),', 1), '') AS user_name,
  CASE WHEN contains(upper(description), 'OVERFLOW') THEN 'YPCI'
    ELSE NULLIF(regexp_extract(party_raw, ',\s\n(.+)', 1), '') END AS holder_name,
  description,
  TRY_CAST(replace(debit_raw, ',', '') AS DECIMAL(18,2)) AS debit,
  TRY_CAST(replace(credit_raw, ',', '') AS DECIMAL(18,2)) AS credit
FROM (
  SELECT *,
    NULLIF(regexp_extract(account_raw, ',\s\n(.+)', 1), '') AS account_name,
    NULLIF(regexp_extract(description_raw, '(.+),', 1), '') AS description
  FROM ledger_export
  WHERE src_file NOT IN (
    SELECT src_file FROM ledger_export
    WHERE txn_raw IS NOT NULL
      AND (NOT regexp_matches(txn_raw, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
           OR try_strptime(txn_raw, '%d-%m-%Y %H:%M') IS NULL)))
