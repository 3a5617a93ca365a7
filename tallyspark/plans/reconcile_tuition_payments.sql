-- Payments of one name and amount take turns; each takes the first unused credit within seven days.
WITH RECURSIVE payments AS (
  SELECT upper(trim(student_name)) AS name_key, paid AS amount, src_file AS bill_file, src_row AS bill_row, payment_date,
    ROW_NUMBER() OVER (PARTITION BY name_key, amount ORDER BY payment_date, src_file, src_row) AS turn
  FROM newest_bills
  WHERE category = 'SPP' AND paid > 0 AND payment_date IS NOT NULL AND student_name IS NOT NULL),
credits AS (
  SELECT upper(trim(holder_name)) AS name_key, credit AS amount, src_file AS ledger_file, src_row AS ledger_row, txn_date,
    ROW_NUMBER() OVER (PARTITION BY name_key, amount ORDER BY txn_date, src_file, src_row) AS credit_no
  FROM distinct_movements
  WHERE category = 'SPP' AND credit > 0 AND txn_date IS NOT NULL AND holder_name <> 'YPCI'),
near AS (
  SELECT p.name_key, p.amount, turn, list(credit_no ORDER BY credit_no) FILTER (credit_no IS NOT NULL) AS choices
  FROM payments p LEFT JOIN credits c
    ON p.name_key = c.name_key AND p.amount = c.amount AND abs(datediff('day', txn_date, payment_date)) <= 7
  GROUP BY ALL),
turns AS (
  SELECT name_key, amount, turn, choices[1] AS taken, COALESCE(choices[1], 0) AS used FROM near WHERE turn = 1
  UNION ALL
  SELECT n.name_key, n.amount, n.turn, list_filter(n.choices, lambda c: c > t.used)[1],
    COALESCE(list_filter(n.choices, lambda c: c > t.used)[1], t.used)
  FROM turns t JOIN near n ON n.name_key = t.name_key AND n.amount = t.amount AND n.turn = t.turn + 1),
placed AS (SELECT * FROM payments JOIN turns USING (name_key, amount, turn))
SELECT CASE WHEN ledger_file IS NULL THEN 'no credit' WHEN bill_file IS NULL THEN 'no bill' ELSE 'matched' END AS status,
  COALESCE(p.name_key, c.name_key) AS name_key, COALESCE(p.amount, c.amount) AS amount,
  bill_file, bill_row, payment_date, ledger_file, ledger_row, txn_date
FROM placed p FULL JOIN credits c ON p.name_key = c.name_key AND p.amount = c.amount AND p.taken = c.credit_no
