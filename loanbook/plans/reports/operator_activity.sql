-- Receipts and movements booked per audit user and date.
WITH tagged AS (
    SELECT user_audit_id, transaction_date, 1 AS r, 0 AS m FROM receipts
    UNION ALL
    SELECT user_audit_id, transaction_date, 0, 1 FROM movements
)
SELECT user_audit_id, transaction_date, CAST(sum(r) AS BIGINT) AS receipt_rows, CAST(sum(m) AS BIGINT) AS movement_rows
FROM tagged GROUP BY ALL
