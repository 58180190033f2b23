-- Movements booked on 2022-06-15, all 8 columns.
SELECT * FROM movements WHERE transaction_date = DATE '2022-06-15'
