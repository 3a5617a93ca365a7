-- Distinct units, categories and bill titles in first-seen order.
WITH st AS (
  SELECT 'unit' AS selector, unit AS value, src_file, src_row FROM bills
  UNION ALL SELECT 'category', category, src_file, src_row FROM bills
  UNION ALL SELECT 'bill_name', bill_name, src_file, src_row FROM bills),
f AS (
  SELECT selector, value, src_file, src_row,
    row_number() OVER (PARTITION BY selector, value ORDER BY src_file, src_row) AS rn
  FROM st)
SELECT selector, value,
  CAST(row_number() OVER (PARTITION BY selector ORDER BY src_file, src_row) AS INTEGER) AS seen_order
FROM f WHERE rn = 1
