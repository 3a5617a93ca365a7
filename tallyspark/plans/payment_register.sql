-- Every comma-separated payment of the current bills' payment cells.
WITH cells AS (
  SELECT DISTINCT src_file, src_row,
    list_filter(string_split(payment_raw, ','), lambda p: NOT regexp_matches(p, '^\s*-?\s*$')) AS parts
  FROM bill_export),
single AS (
  SELECT b.*, len(parts) AS n, unnest(parts) AS part, unnest(range(1, len(parts) + 1)) AS payment_no
  FROM newest_bills b JOIN cells USING (src_file, src_row))
SELECT src_file, src_row, CAST(payment_no AS INTEGER) AS payment_no, student_id, bill_name, unit,
  NULLIF(trim(regexp_extract(part, '^([^0-9]*)', 1)), '') AS method,
  try_strptime(NULLIF(regexp_extract(part, '([0-9]{2}-[0-9]{2}-[0-9]{4})', 1), ''), '%d-%m-%Y')::DATE AS paid_on,
  CASE WHEN try_strptime(regexp_extract(part, '([0-9]{2}:[0-9]{2})', 1), '%H:%M') IS NOT NULL
    THEN regexp_extract(part, '([0-9]{2}:[0-9]{2})', 1) END AS paid_at,
  CASE WHEN n = 1 THEN paid END AS amount
FROM single
