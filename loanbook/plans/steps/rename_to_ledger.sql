-- The movements of 2022-06-15 under ledger column names.
SELECT contract_entity_branch_id, associated_contract_account_id, gl_account_date, movement_sequence_id, concept_id,
       transaction_date AS gf_operation_date, user_audit_id AS gf_audit_operuser_id, movement_amount AS gf_detail_loan_amount
FROM movements WHERE transaction_date = DATE '2022-06-15'
