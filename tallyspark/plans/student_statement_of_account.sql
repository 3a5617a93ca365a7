-- Tuition bills and tuition credits per student name in date order, with the balance owed.
WITH d AS (SELECT DISTINCT * FROM bills),
l AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM d GROUP BY ALL),
c AS (
  SELECT d.* FROM d JOIN l
    ON d.student_id IS NOT DISTINCT FROM l.student_id AND d.bill_name IS NOT DISTINCT FROM l.bill_name
   AND d.bill_date IS NOT DISTINCT FROM l.bill_date AND d.src_file = l.m),
e AS (
  SELECT upper(trim(student_name)) AS name_key, bill_date AS entry_date, 'bill' AS kind, bill_name AS text,
    CAST(COALESCE(total, 0) AS DECIMAL(38,2)) AS amount, src_file, src_row
  FROM c WHERE category = 'SPP' AND student_name IS NOT NULL
  UNION ALL
  SELECT upper(trim(holder_name)), txn_date, 'payment', description,
    CAST(-COALESCE(credit, 0) AS DECIMAL(38,2)), src_file, src_row
  FROM distinct_movements WHERE category = 'SPP' AND holder_name IS NOT NULL)
SELECT name_key, CAST(row_number() OVER w AS INTEGER) AS seq, entry_date, kind, text, amount,
  CAST(SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS balance,
  src_file, src_row
FROM e
WINDOW w AS (PARTITION BY name_key ORDER BY entry_date NULLS LAST, kind, src_file, src_row)
