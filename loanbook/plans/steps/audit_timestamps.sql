-- Each distinct audit stamp of receipts and movements, parsed to the second.
WITH s AS (
    SELECT movement_sequence_id FROM receipts
    UNION
    SELECT movement_sequence_id FROM movements
)
SELECT movement_sequence_id,
       CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS audit_ts
FROM s
