-- Every bill row, typed and enriched.
SELECT * FROM bills
