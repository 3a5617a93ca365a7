-- Credits above their account's mean plus three standard deviations.
WITH r AS (SELECT * FROM ledger WHERE account_code IS NOT NULL AND credit IS NOT NULL),
s AS (
  SELECT account_code, COUNT(*) AS n, AVG(CAST(credit AS DOUBLE)) AS mean,
    STDDEV_POP(CAST(credit AS DOUBLE)) AS sd
  FROM r GROUP BY account_code)
SELECT r.account_code, r.src_file, r.src_row, r.txn_date, r.holder_name, r.credit,
  (CAST(r.credit AS DOUBLE) - s.mean) / s.sd AS z
FROM r JOIN s ON r.account_code = s.account_code
WHERE s.n >= 30 AND s.sd > 0 AND CAST(r.credit AS DOUBLE) > s.mean + 3 * s.sd
