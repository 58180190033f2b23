-- Accounts of each date ranked by that day's receipt total; ties share a rank.
WITH lines AS (
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'capital' AS g_detail_loan_type,
       CAST(movement_capital_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE movement_capital_amount > 0
    UNION ALL
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'taxes' AS g_detail_loan_type,
       CAST(tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount > 0
    UNION ALL
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'interest' AS g_detail_loan_type,
       CAST(movement_interest_amount + overdue_capital_interest_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE movement_interest_amount + overdue_capital_interest_amount > 0
    UNION ALL
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'FeePaid' AS g_detail_loan_type,
       CAST(movement_commissions_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE movement_commissions_amount > 0
    UNION ALL
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'Mail Exp' AS g_detail_loan_type,
       CAST(mail_expenses_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE mail_expenses_amount > 0
    UNION ALL
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
       'Gen Exp' AS g_detail_loan_type,
       CAST(other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
       transaction_date AS gf_operation_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM receipts WHERE other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount > 0
),
totals AS (
    SELECT gf_operation_date, contract_entity_branch_id, associated_contract_account_id,
           CAST(sum(gf_detail_loan_amount) AS DECIMAL(31, 2)) AS total_amount
    FROM lines WHERE associated_contract_account_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY gf_operation_date ORDER BY total_amount DESC) AS INTEGER) AS day_rank
FROM totals
