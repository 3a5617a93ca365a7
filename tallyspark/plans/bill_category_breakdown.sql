-- Paid and outstanding per bill title; monthly categories also per month.
SELECT category, bill_name,
  CASE WHEN category IN ('SPP', 'JEMPUTAN') THEN month_order END AS month_order,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM bills
WHERE category IS NOT NULL AND bill_name IS NOT NULL
  AND (category NOT IN ('SPP', 'JEMPUTAN') OR month_order IS NOT NULL)
GROUP BY 1, 2, 3
