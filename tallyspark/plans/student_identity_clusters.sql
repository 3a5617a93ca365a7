-- Student numbers grouped by names they share, directly or through others.
WITH RECURSIVE ids AS (SELECT DISTINCT student_id FROM bills WHERE student_id IS NOT NULL),
edges AS (
  SELECT DISTINCT student_id, upper(trim(student_name)) AS nk FROM bills
  WHERE student_id IS NOT NULL AND student_name IS NOT NULL),
pairs AS (
  SELECT DISTINCT e1.student_id AS a, e2.student_id AS b FROM edges e1 JOIN edges e2 ON e1.nk = e2.nk
  UNION SELECT student_id, student_id FROM ids),
reach(a, b) AS (
  SELECT a, b FROM pairs
  UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a)
SELECT a AS student_id, MIN(b) AS cluster_id, COUNT(DISTINCT b) AS size FROM reach GROUP BY a
