-- Every kept ledger row, typed and split.
SELECT * FROM ledger
