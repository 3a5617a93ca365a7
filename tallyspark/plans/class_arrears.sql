-- Unpaid bills per unit and class.
SELECT unit, class_name, COUNT(DISTINCT student_id) AS students, COUNT(*) AS bills,
  CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM bills WHERE unpaid_flag = 'Belum' GROUP BY unit, class_name
