-- Billed, paid and outstanding with the paid share per unit, year and category.
SELECT unit, academic_year, category, COUNT(*) AS bills,
  CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding,
  CASE WHEN COALESCE(SUM(total), 0) = 0 THEN NULL
       ELSE CAST(COALESCE(SUM(paid), 0) AS DOUBLE) / CAST(SUM(total) AS DOUBLE) END AS rate
FROM bills GROUP BY unit, academic_year, category
