-- Merged bills and cleaned ledger per month and unit.
WITH rows AS (SELECT DISTINCT * FROM bills),
latest AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM rows GROUP BY ALL),
merged AS (
  SELECT r.* FROM rows r JOIN latest l
    ON r.student_id IS NOT DISTINCT FROM l.student_id AND r.bill_name IS NOT DISTINCT FROM l.bill_name
   AND r.bill_date IS NOT DISTINCT FROM l.bill_date AND r.src_file = l.m),
sides AS (
  SELECT strftime(bill_date, '%Y-%m') AS month, unit, 1 AS bill, total, paid, outstanding, 0 AS credit FROM merged
  UNION ALL
  SELECT strftime(txn_date, '%Y-%m'), unit, NULL, 0, 0, 0, credit FROM distinct_movements)
SELECT month, unit, COUNT(bill) AS bills,
  CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS billed, CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS revenue
FROM sides GROUP BY month, unit
