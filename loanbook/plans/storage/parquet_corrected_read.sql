-- The whole receipts table, every row and column as stored.
SELECT * FROM receipts
