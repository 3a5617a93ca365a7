-- Raw bill cells holding text that normalization turned into null.
WITH raw AS (SELECT src_file, src_row, bill_date_raw, due_date_raw, payment_raw, total_raw, paid_raw,
    outstanding_raw, tags, bill_name, COUNT(*) AS c FROM bill_export GROUP BY ALL),
norm AS (SELECT DISTINCT src_file, src_row, bill_date, due_date, payment_date, total, paid, outstanding,
    unit, category FROM bills),
j AS (SELECT * FROM raw JOIN norm USING (src_file, src_row)),
f AS (SELECT CAST(SUM(c) AS BIGINT) AS total_rows,
  SUM(CASE WHEN bill_date_raw IS NOT NULL AND NOT regexp_matches(bill_date_raw, '^\s*$') AND bill_date_raw <> '-' AND bill_date IS NULL THEN c ELSE 0 END) AS bill_date_raw,
  SUM(CASE WHEN due_date_raw IS NOT NULL AND NOT regexp_matches(due_date_raw, '^\s*$') AND due_date_raw <> '-' AND due_date IS NULL THEN c ELSE 0 END) AS due_date_raw,
  SUM(CASE WHEN payment_raw IS NOT NULL AND NOT regexp_matches(payment_raw, '^\s*$') AND payment_raw <> '-' AND payment_date IS NULL THEN c ELSE 0 END) AS payment_raw,
  SUM(CASE WHEN total_raw IS NOT NULL AND NOT regexp_matches(total_raw, '^\s*$') AND total_raw <> '-' AND total IS NULL THEN c ELSE 0 END) AS total_raw,
  SUM(CASE WHEN paid_raw IS NOT NULL AND NOT regexp_matches(paid_raw, '^\s*$') AND paid_raw <> '-' AND paid IS NULL THEN c ELSE 0 END) AS paid_raw,
  SUM(CASE WHEN outstanding_raw IS NOT NULL AND NOT regexp_matches(outstanding_raw, '^\s*$') AND outstanding_raw <> '-' AND outstanding IS NULL THEN c ELSE 0 END) AS outstanding_raw,
  SUM(CASE WHEN tags IS NOT NULL AND NOT regexp_matches(tags, '^\s*$') AND tags <> '-' AND unit IS NULL THEN c ELSE 0 END) AS tags,
  SUM(CASE WHEN bill_name IS NOT NULL AND NOT regexp_matches(bill_name, '^\s*$') AND bill_name <> '-' AND category IS NULL THEN c ELSE 0 END) AS bill_name
  FROM j)
SELECT column_name, CAST(failed_rows AS BIGINT) AS failed_rows, total_rows FROM (
  UNPIVOT f ON bill_date_raw, due_date_raw, payment_raw, total_raw, paid_raw, outstanding_raw, tags, bill_name
  INTO NAME column_name VALUE failed_rows)
