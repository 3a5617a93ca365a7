-- Paid bills, late ones and days late per unit and category.
SELECT unit, category, COUNT(*) AS paid_bills,
  COUNT(CASE WHEN d > 0 THEN 1 END) AS late_bills,
  CAST(COUNT(CASE WHEN d > 0 THEN 1 END) AS DOUBLE) / COUNT(*) AS late_share,
  AVG(CASE WHEN d > 0 THEN d END) AS avg_days_late,
  CAST(MAX(CASE WHEN d > 0 THEN d END) AS INTEGER) AS max_days_late
FROM (
  SELECT unit, category, payment_date - due_date AS d FROM bills
  WHERE payment_date IS NOT NULL AND due_date IS NOT NULL)
GROUP BY unit, category
