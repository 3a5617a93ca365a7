-- Monthly balances of every account, months without movements included.
WITH dated AS (SELECT *, date_trunc('month', txn_date)::DATE AS m FROM distinct_movements WHERE txn_date IS NOT NULL),
months AS (
  SELECT account_code, unnest(generate_series(MIN(m), (SELECT MAX(m) FROM dated), INTERVAL 1 MONTH))::DATE AS m
  FROM dated GROUP BY account_code),
sums AS (
  SELECT months.account_code, months.m, COUNT(d.src_file) AS movements,
    CAST(COALESCE(SUM(d.debit), 0) AS DECIMAL(38,2)) AS debit, CAST(COALESCE(SUM(d.credit), 0) AS DECIMAL(38,2)) AS credit
  FROM months LEFT JOIN dated d ON months.account_code IS NOT DISTINCT FROM d.account_code AND months.m = d.m
  GROUP BY months.account_code, months.m),
closed AS (SELECT *, SUM(credit - debit) OVER (PARTITION BY account_code ORDER BY m) AS closing FROM sums)
SELECT account_code, strftime(m, '%Y-%m') AS month, movements, closing - credit + debit AS opening, debit, credit, closing
FROM closed
