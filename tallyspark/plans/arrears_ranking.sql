-- Unpaid total per student name and number, largest first.
SELECT student_name, student_id, CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(38,2)) AS outstanding
FROM bills
WHERE unpaid_flag = 'Belum' AND student_name IS NOT NULL AND student_id IS NOT NULL
GROUP BY student_name, student_id
ORDER BY outstanding DESC, student_name, student_id
