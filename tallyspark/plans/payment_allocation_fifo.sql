-- Each student's tuition credits spread over their current tuition bills, oldest first.
WITH d AS (SELECT DISTINCT * FROM bills),
l AS (SELECT student_id, bill_name, bill_date, MAX(src_file) AS m FROM d GROUP BY ALL),
c AS (
  SELECT d.* FROM d JOIN l
    ON d.student_id IS NOT DISTINCT FROM l.student_id AND d.bill_name IS NOT DISTINCT FROM l.bill_name
   AND d.bill_date IS NOT DISTINCT FROM l.bill_date AND d.src_file = l.m),
t AS (
  SELECT *, upper(trim(student_name)) AS name_key, CAST(COALESCE(total, 0) AS DECIMAL(38,2)) AS amount
  FROM c WHERE category = 'SPP' AND student_name IS NOT NULL),
cash AS (
  SELECT upper(trim(holder_name)) AS name_key, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credited
  FROM distinct_movements WHERE category = 'SPP' AND holder_name IS NOT NULL GROUP BY 1),
n AS (
  SELECT t.*, row_number() OVER w AS seq,
    SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS billed
  FROM t
  WINDOW w AS (PARTITION BY name_key ORDER BY due_date NULLS LAST, bill_date NULLS LAST, src_file, src_row)),
a AS (
  SELECT n.*, CAST(COALESCE(cash.credited, 0) AS DECIMAL(38,2)) AS cred
  FROM n LEFT JOIN cash ON cash.name_key = n.name_key)
SELECT name_key, CAST(seq AS INTEGER) AS seq, student_id, bill_name, due_date, total, cred AS credited,
  CAST(least(greatest(cred - (billed - amount), 0), amount) AS DECIMAL(38,2)) AS allocated,
  CAST(amount - least(greatest(cred - (billed - amount), 0), amount) AS DECIMAL(38,2)) AS remaining,
  unpaid_flag, src_file, src_row
FROM a
