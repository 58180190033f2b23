-- Rows whose audit stamp cannot be read, per table, date and stamp text.
WITH stamped AS (
    SELECT 'receipts' AS source, transaction_date, movement_sequence_id FROM receipts
    UNION ALL
    SELECT 'movements', transaction_date, movement_sequence_id FROM movements
)
SELECT source, transaction_date, movement_sequence_id, count(*) AS row_count
FROM stamped
WHERE (CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END) IS NULL
GROUP BY ALL
