-- Receipts and movements set aside before the ledger, with their reasons.
WITH codes AS (
    SELECT DISTINCT substring(gf_catalog_val_id, 1, 2) AS code FROM catalog_values
    WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
),
flagged AS (
    SELECT 'receipts' AS source, transaction_date, contract_entity_branch_id, associated_contract_account_id,
           movement_sequence_id, list_sort(list_filter([
        CASE WHEN movement_sequence_id IS NOT NULL AND (CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END) IS NULL THEN 'bad_audit_stamp' END,
        CASE WHEN associated_contract_account_id IS NULL OR gl_account_date IS NULL OR movement_sequence_id IS NULL
                  OR settlement_date IS NULL THEN 'missing_id_part' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM receipts
    UNION ALL
    SELECT 'movements', transaction_date, contract_entity_branch_id, associated_contract_account_id,
           movement_sequence_id, list_sort(list_filter([
        CASE WHEN movement_sequence_id IS NOT NULL AND (CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END) IS NULL THEN 'bad_audit_stamp' END,
        CASE WHEN associated_contract_account_id IS NULL OR gl_account_date IS NULL OR movement_sequence_id IS NULL
                  OR concept_id IS NULL THEN 'missing_id_part' END,
        CASE WHEN concept_id IS NOT NULL AND concept_id NOT IN (SELECT code FROM codes WHERE code IS NOT NULL) THEN 'unknown_concept' END
    ], lambda x: x IS NOT NULL))
    FROM movements
)
SELECT * FROM flagged WHERE len(reasons) > 0
