-- Credit per unit with its share of all units' credit.
WITH u AS (
  SELECT unit, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS revenue
  FROM ledger WHERE unit IS NOT NULL GROUP BY unit),
p AS (
  SELECT unit, revenue,
    CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
         ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) * 100 END AS pct
  FROM u)
SELECT unit, revenue, pct, unit || ' - ' || printf('%.1f', pct) || '%' AS label FROM p ORDER BY unit
