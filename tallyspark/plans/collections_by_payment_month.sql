-- Paid amounts per unit and month of payment, over the current state of each bill.
WITH d AS (SELECT DISTINCT * FROM bills),
l AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM d GROUP BY ALL),
c AS (
  SELECT d.* FROM d JOIN l
    ON d.student_id IS NOT DISTINCT FROM l.student_id AND d.bill_name IS NOT DISTINCT FROM l.bill_name
   AND d.bill_date IS NOT DISTINCT FROM l.bill_date AND d.src_file = l.m)
SELECT unit, strftime(payment_date, '%Y-%m') AS month, COUNT(*) AS bills,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid
FROM c WHERE payment_date IS NOT NULL GROUP BY 1, 2
