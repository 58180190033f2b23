-- Every movement with its movement id.
SELECT contract_entity_branch_id, associated_contract_account_id, gl_account_date, movement_sequence_id,
       concept_id,
       'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id AS g_movement_id
FROM movements
