-- Paid and outstanding per period label and category, two rows per group.
WITH g AS (
  SELECT category, regexp_replace(bill_name, 'SPP BULAN|JEMPUTAN', '', 'g') AS period,
    CASE WHEN category IN ('SPP', 'JEMPUTAN') THEN month_order END AS month_order,
    paid, outstanding
  FROM bills
  WHERE category IS NOT NULL AND bill_name IS NOT NULL
    AND (category NOT IN ('SPP', 'JEMPUTAN') OR month_order IS NOT NULL)),
s AS (
  SELECT category, period, month_order,
    CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS p,
    CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS o
  FROM g GROUP BY category, period, month_order)
SELECT upper(substr(category, 1, 1)) || lower(substr(category, 2)) AS category, period, month_order,
  'Terbayarkan' AS measure, p AS amount FROM s
UNION ALL
SELECT upper(substr(category, 1, 1)) || lower(substr(category, 2)), period, month_order,
  'Kekurangan', o FROM s
