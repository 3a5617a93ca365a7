-- Date span of the whole ledger.
SELECT strftime(MIN(txn_date), '%d-%m-%Y') AS first_date, strftime(MAX(txn_date), '%d-%m-%Y') AS last_date
FROM ledger
