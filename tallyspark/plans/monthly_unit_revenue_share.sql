-- Each unit's share of the month's credit.
WITH m AS (
  SELECT strftime(txn_date, '%Y-%m') AS month, unit, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS revenue
  FROM ledger WHERE unit IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2)
SELECT month, unit, revenue,
  CASE WHEN SUM(revenue) OVER (PARTITION BY month) = 0 THEN NULL
       ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) * 100 END AS pct
FROM m
