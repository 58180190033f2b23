-- Receipts per transaction date by days from transaction to settlement.
SELECT transaction_date, CAST(settlement_date - transaction_date AS INTEGER) AS settlement_lag_days,
       count(*) AS receipt_rows, sum(movement_capital_amount) AS capital_total
FROM receipts
GROUP BY ALL
