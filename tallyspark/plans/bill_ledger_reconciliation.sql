-- Tuition paid per the bills versus tuition credited in the ledger, per name and month.
WITH b AS (
  SELECT upper(trim(student_name)) AS name_key, strftime(payment_date, '%Y-%m') AS month,
    COALESCE(SUM(paid), 0) AS billed_paid
  FROM bills WHERE category = 'SPP' AND payment_date IS NOT NULL AND student_name IS NOT NULL
  GROUP BY 1, 2),
l AS (
  SELECT upper(trim(holder_name)) AS name_key, strftime(txn_date, '%Y-%m') AS month,
    COALESCE(SUM(credit), 0) AS ledger_credit
  FROM ledger WHERE category = 'SPP' AND txn_date IS NOT NULL AND holder_name IS NOT NULL
  GROUP BY 1, 2)
SELECT COALESCE(b.name_key, l.name_key) AS name_key, COALESCE(b.month, l.month) AS month,
  CAST(COALESCE(b.billed_paid, 0) AS DECIMAL(38,2)) AS billed_paid,
  CAST(COALESCE(l.ledger_credit, 0) AS DECIMAL(38,2)) AS ledger_credit,
  CAST(COALESCE(l.ledger_credit, 0) - COALESCE(b.billed_paid, 0) AS DECIMAL(38,2)) AS difference
FROM b FULL OUTER JOIN l ON b.name_key = l.name_key AND b.month = l.month
