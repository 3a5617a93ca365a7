-- Movements of accepted workbooks, those equal in all text cells once, at the first source position.
SELECT * FROM ledger SEMI JOIN (
  SELECT first.f AS src_file, first.r AS src_row FROM (
    SELECT MIN({'f': src_file, 'r': src_row}) AS first FROM ledger_export
    WHERE src_file IN (SELECT src_file FROM ledger)
    GROUP BY txn_raw, account_raw, party_raw, description_raw, debit_raw, credit_raw))
USING (src_file, src_row)
QUALIFY ROW_NUMBER() OVER (PARTITION BY src_file, src_row) = 1
