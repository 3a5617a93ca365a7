-- Monthly credit per unit and a least-squares trend for the three months after the last one.
WITH m AS (
  SELECT unit, CAST(date_trunc('month', txn_date) AS DATE) AS ms,
    CAST(COALESCE(SUM(credit), 0) AS DECIMAL(38,2)) AS credit
  FROM ledger WHERE unit IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2),
i AS (SELECT *, CAST(datediff('month', MIN(ms) OVER (PARTITION BY unit), ms) AS DOUBLE) AS t FROM m),
f AS (
  SELECT unit, regr_slope(CAST(credit AS DOUBLE), t) AS slope, regr_intercept(CAST(credit AS DOUBLE), t) AS intercept,
    MAX(t) AS last_t, MIN(ms) AS first_month, COUNT(*) AS history_months
  FROM i GROUP BY unit),
s AS (SELECT f.*, r.step FROM f CROSS JOIN range(1, 4) AS r(step))
SELECT i.unit, strftime(i.ms, '%Y-%m') AS month, i.credit, 'history' AS kind, f.history_months
FROM i JOIN f ON f.unit = i.unit
UNION ALL
SELECT unit, strftime(first_month + to_months(CAST(last_t + step AS INTEGER)), '%Y-%m'),
  CAST(COALESCE(intercept + slope * (last_t + step), 0) AS DECIMAL(38,2)), 'forecast', history_months
FROM s
