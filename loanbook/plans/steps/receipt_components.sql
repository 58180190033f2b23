-- The six component lines of the receipts of 2022-06-15, appended.
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'capital' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(movement_capital_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND movement_capital_amount > 0
UNION ALL
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'taxes' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount > 0
UNION ALL
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'interest' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(movement_interest_amount + overdue_capital_interest_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND movement_interest_amount + overdue_capital_interest_amount > 0
UNION ALL
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'FeePaid' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(movement_commissions_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND movement_commissions_amount > 0
UNION ALL
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'Mail Exp' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(mail_expenses_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND mail_expenses_amount > 0
UNION ALL
SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'Gen Exp' AS g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
       CAST(other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
FROM receipts
WHERE transaction_date = DATE '2022-06-15' AND other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount > 0
