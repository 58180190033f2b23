-- The ledger of every business date, each booked against its own snapshot.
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
cat AS (
    SELECT substring(gf_catalog_val_id, 1, 2) AS code,
           regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS label
    FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
),
lab AS (
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id AS g_movement_id,
           cat.label AS g_detail_loan_type, contract_entity_branch_id, associated_contract_account_id,
           movement_amount AS gf_detail_loan_amount, transaction_date AS gf_operation_date, movement_sequence_id, user_audit_id
    FROM movements JOIN cat ON movements.concept_id = cat.code
),
pairs AS (
    SELECT DISTINCT lab.gf_operation_date, lab.g_movement_id, acc.ccy
    FROM lab LEFT JOIN acc
        ON lab.contract_entity_branch_id = acc.b AND lab.associated_contract_account_id = acc.a AND lab.gf_operation_date = acc.d
),
booked AS (
    SELECT lines.g_movement_id, lines.g_detail_loan_type, lines.gf_detail_loan_amount, acc.ccy, lines.gf_operation_date,
           lines.movement_sequence_id, lines.user_audit_id
    FROM lines LEFT JOIN acc
        ON lines.contract_entity_branch_id = acc.b AND lines.associated_contract_account_id = acc.a AND lines.gf_operation_date = acc.d
    UNION ALL
    SELECT lab.g_movement_id, lab.g_detail_loan_type, CAST(lab.gf_detail_loan_amount AS DECIMAL(21, 2)), pairs.ccy, lab.gf_operation_date,
           lab.movement_sequence_id, lab.user_audit_id
    FROM lab LEFT JOIN pairs
        ON lab.gf_operation_date = pairs.gf_operation_date AND lab.g_movement_id = pairs.g_movement_id
),
ledger AS (
    SELECT g_movement_id, g_detail_loan_type, CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
           CAST(NULL AS VARCHAR) AS g_banking_operation_id, CAST(NULL AS VARCHAR) AS gf_local_account_contract_id,
           gf_detail_loan_amount, ccy AS g_detail_loan_currency_id, gf_operation_date,
           CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS gf_opern_audit_insert_date,
           CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS gf_operational_audit_date,
           user_audit_id AS gf_audit_operuser_id, CAST(NULL AS VARCHAR) AS gf_user_audit_id,
           CASE WHEN regexp_full_match(movement_sequence_id,
             '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
         THEN date_trunc('second', try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS gf_audit_date,
           current_date AS gf_cutoff_date
    FROM booked
)
SELECT * FROM ledger
