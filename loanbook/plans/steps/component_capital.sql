-- The 'capital' line of each receipt of 2022-06-15 whose sum is above zero.
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'capital' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       movement_capital_amount AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND movement_capital_amount > 0
