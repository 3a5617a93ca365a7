-- Fees billed and earned per month: the yearly activity fee in equal parts until June, June taking the rest.
WITH priced AS (
  SELECT unit, category, total, date_trunc('month', bill_date) AS start,
    CASE WHEN category = 'BIAYA KEGIATAN SATU TAHUN' AND bill_date IS NOT NULL
      THEN (18 - month(bill_date)) % 12 + 1 ELSE 1 END AS n
  FROM newest_bills WHERE total IS NOT NULL),
parts AS (
  SELECT *, CAST(round_even(CAST(total * 100 AS DOUBLE) / n, 0) AS BIGINT) * 0.01 AS part, unnest(range(n)) AS i FROM priced),
monthly AS (
  SELECT strftime(start + to_months(CAST(i AS INTEGER)), '%Y-%m') AS month, unit, category,
    SUM(CASE WHEN i = 0 THEN total ELSE 0 END) AS billed,
    SUM(CASE WHEN i = n - 1 THEN total - part * (n - 1) ELSE part END) AS earned
  FROM parts GROUP BY ALL)
SELECT *, CASE WHEN month IS NOT NULL
  THEN SUM(billed - earned) OVER (PARTITION BY unit, category ORDER BY month NULLS FIRST) END AS deferred
FROM monthly
