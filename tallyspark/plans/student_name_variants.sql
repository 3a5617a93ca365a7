-- Student numbers seen with two or more exact spellings of the name.
SELECT student_id, COUNT(*) AS names, list_sort(list(student_name)) AS spellings
FROM (
  SELECT DISTINCT student_id, student_name FROM bills
  WHERE student_name IS NOT NULL AND student_id IS NOT NULL)
GROUP BY student_id HAVING COUNT(*) >= 2
