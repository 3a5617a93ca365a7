-- Paid and outstanding per bill category.
SELECT category,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM bills WHERE category IS NOT NULL GROUP BY category ORDER BY category
