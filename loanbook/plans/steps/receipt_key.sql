-- Every receipt with its movement id.
SELECT contract_entity_branch_id, associated_contract_account_id, gl_account_date, movement_sequence_id,
       settlement_date,
       'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id
FROM receipts
