-- Per date and currency of the receipt ledger of every date: the six component totals.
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
acc AS (
    SELECT concatenated_entity_branch_id AS b, account_id AS a, information_date AS d, CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END AS ccy
    FROM accounts
),
rledger AS (
    SELECT lines.*, acc.ccy AS g_detail_loan_currency_id
    FROM lines LEFT JOIN acc
        ON lines.contract_entity_branch_id = acc.b AND lines.associated_contract_account_id = acc.a AND lines.gf_operation_date = acc.d
)
SELECT gf_operation_date, g_detail_loan_currency_id,
       CAST(sum(CASE WHEN g_detail_loan_type = 'capital' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS capital_amount,
       CAST(sum(CASE WHEN g_detail_loan_type = 'taxes' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS taxes_amount,
       CAST(sum(CASE WHEN g_detail_loan_type = 'interest' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS interest_amount,
       CAST(sum(CASE WHEN g_detail_loan_type = 'FeePaid' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS fee_paid_amount,
       CAST(sum(CASE WHEN g_detail_loan_type = 'Mail Exp' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS mail_exp_amount,
       CAST(sum(CASE WHEN g_detail_loan_type = 'Gen Exp' THEN gf_detail_loan_amount END) AS DECIMAL(31, 2)) AS gen_exp_amount
FROM rledger GROUP BY gf_operation_date, g_detail_loan_currency_id
