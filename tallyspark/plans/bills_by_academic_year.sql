-- Billed, paid and outstanding per academic year and unit.
SELECT academic_year, unit, COUNT(*) AS bills,
  CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS total,
  CAST(COALESCE(SUM(paid), 0) AS DECIMAL(38,2)) AS paid,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM bills GROUP BY academic_year, unit
