-- Kept ledger rows holding text that normalization could not split or read.
WITH raw AS (SELECT src_file, src_row, account_raw, party_raw, description_raw, debit_raw, credit_raw,
    COUNT(*) AS c FROM ledger_export GROUP BY ALL),
norm AS (SELECT DISTINCT src_file, src_row, account_code, account_name, user_name, holder_name,
    description, unit, debit, credit FROM ledger),
j AS (SELECT * FROM raw JOIN norm USING (src_file, src_row)),
f AS (SELECT CAST(SUM(c) AS BIGINT) AS kept_rows,
  SUM(CASE WHEN account_raw IS NOT NULL AND account_raw <> '-' AND account_code IS NULL THEN c ELSE 0 END) AS account_code,
  SUM(CASE WHEN account_raw IS NOT NULL AND account_raw <> '-' AND account_name IS NULL THEN c ELSE 0 END) AS account_name,
  SUM(CASE WHEN party_raw IS NOT NULL AND party_raw <> '-' AND user_name IS NULL THEN c ELSE 0 END) AS user_name,
  SUM(CASE WHEN party_raw IS NOT NULL AND party_raw <> '-' AND holder_name IS NULL THEN c ELSE 0 END) AS holder_name,
  SUM(CASE WHEN description_raw IS NOT NULL AND description_raw <> '-' AND description IS NULL THEN c ELSE 0 END) AS description,
  SUM(CASE WHEN account_raw IS NOT NULL AND account_raw <> '-' AND unit IS NULL THEN c ELSE 0 END) AS unit,
  SUM(CASE WHEN debit_raw IS NOT NULL AND debit_raw <> '-' AND debit IS NULL THEN c ELSE 0 END) AS debit,
  SUM(CASE WHEN credit_raw IS NOT NULL AND credit_raw <> '-' AND credit IS NULL THEN c ELSE 0 END) AS credit
  FROM j)
SELECT column_name, CAST(failed_rows AS BIGINT) AS failed_rows, kept_rows FROM (
  UNPIVOT f ON account_code, account_name, user_name, holder_name, description, unit, debit, credit
  INTO NAME column_name VALUE failed_rows)
