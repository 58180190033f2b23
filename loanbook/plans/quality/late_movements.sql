-- Movements stamped one or more calendar days after their transaction date.
WITH s AS (
    SELECT contract_entity_branch_id, associated_contract_account_id, transaction_date, movement_sequence_id,
           CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS audit_ts
    FROM movements
)
SELECT *, CAST(CAST(audit_ts AS DATE) - transaction_date AS INTEGER) AS lag_days
FROM s
WHERE audit_ts IS NOT NULL AND CAST(audit_ts AS DATE) - transaction_date >= 1
