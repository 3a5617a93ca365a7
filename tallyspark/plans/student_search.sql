-- Distinct students whose name or number contains the text '0'.
SELECT DISTINCT student_name, student_id FROM bills
WHERE contains(lower(student_name), '0') OR contains(lower(student_id), '0')
