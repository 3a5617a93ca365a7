-- Trimmed, upper-cased names held by two or more student numbers.
SELECT name_key, COUNT(*) AS ids, list_sort(list(student_id)) AS student_ids
FROM (
  SELECT DISTINCT upper(trim(student_name)) AS name_key, student_id FROM bills
  WHERE student_name IS NOT NULL AND student_id IS NOT NULL)
GROUP BY name_key HAVING COUNT(*) >= 2
