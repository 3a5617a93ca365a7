-- Unpaid bills per unit by days past due on 2025-06-30.
SELECT unit, bucket, COUNT(*) AS bills, CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM (
  SELECT unit, outstanding,
    CASE WHEN due_date IS NULL THEN 'no due date'
         WHEN DATE '2025-06-30' - due_date <= 0 THEN 'not due'
         WHEN DATE '2025-06-30' - due_date <= 30 THEN '1-30'
         WHEN DATE '2025-06-30' - due_date <= 60 THEN '31-60'
         WHEN DATE '2025-06-30' - due_date <= 90 THEN '61-90'
         ELSE 'over 90' END AS bucket
  FROM bills WHERE unpaid_flag = 'Belum')
GROUP BY unit, bucket
