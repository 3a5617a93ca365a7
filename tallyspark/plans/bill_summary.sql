-- One row of headline figures over all bills.
SELECT COUNT(bill_name) AS bill_count,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding,
  CASE WHEN MIN(due_date) IS NULL THEN 'Data tidak tersedia' ELSE strftime(MIN(due_date), '%d-%m-%Y') END AS first_due,
  CASE WHEN MIN(due_date) IS NULL THEN 'Data tidak tersedia' ELSE strftime(MAX(due_date), '%d-%m-%Y') END AS last_due,
  CASE WHEN MIN(due_date) IS NULL OR MAX(payment_date) IS NULL THEN 'Data tidak tersedia'
       ELSE strftime(MAX(payment_date), '%d-%m-%Y') END AS last_payment
FROM bills
