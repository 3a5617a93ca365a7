-- Users and holders with at least one percent of their role's rows.
WITH r AS (
  SELECT 'user' AS role, user_name AS value FROM ledger WHERE user_name IS NOT NULL
  UNION ALL SELECT 'holder', holder_name FROM ledger WHERE holder_name IS NOT NULL),
c AS (SELECT role, value, COUNT(*) AS n FROM r GROUP BY role, value),
s AS (SELECT role, value, CAST(n AS DOUBLE) / CAST(SUM(n) OVER (PARTITION BY role) AS DOUBLE) AS share FROM c)
SELECT role, value, share FROM s WHERE share >= 0.01
