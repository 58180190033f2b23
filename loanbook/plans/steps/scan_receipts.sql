-- Receipts booked on 2022-06-15, all 20 columns.
SELECT * FROM receipts WHERE transaction_date = DATE '2022-06-15'
