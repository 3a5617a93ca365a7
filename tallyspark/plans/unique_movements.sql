-- Each distinct movement once, with its first source position and count.
SELECT txn_date, account_code, account_name, category, unit, user_name, holder_name, description,
  debit, credit, first_pos.src_file AS src_file, first_pos.src_row AS src_row, occurrences
FROM (
  SELECT txn_date, account_code, account_name, category, unit, user_name, holder_name, description,
    debit, credit, MIN({'src_file': src_file, 'src_row': src_row}) AS first_pos, COUNT(*) AS occurrences
  FROM ledger
  GROUP BY ALL)
