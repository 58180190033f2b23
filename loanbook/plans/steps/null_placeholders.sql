-- The movements of 2022-06-15 with the four never-filled ledger columns.
SELECT *, CAST(NULL AS VARCHAR) AS g_account_ref_move_id, CAST(NULL AS VARCHAR) AS g_banking_operation_id,
       CAST(NULL AS VARCHAR) AS gf_local_account_contract_id, CAST(NULL AS VARCHAR) AS gf_user_audit_id
FROM movements WHERE transaction_date = DATE '2022-06-15'
