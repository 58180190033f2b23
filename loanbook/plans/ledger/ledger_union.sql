-- Receipt half and movement half of 2022-06-15 appended column to column, no row merged.
SELECT * FROM (
WITH r AS (
    SELECT
        'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
        *
    FROM receipts
    WHERE transaction_date = DATE '2022-06-15'
),
lines AS (
    SELECT g_movement_id, 'capital' AS g_detail_loan_type, movement_capital_amount AS amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE movement_capital_amount > 0
    UNION ALL
    SELECT g_movement_id, 'taxes', tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount
               + vat_other_expenses_amount + vat_life_damage_insrnc_amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount
               + vat_other_expenses_amount + vat_life_damage_insrnc_amount > 0
    UNION ALL
    SELECT g_movement_id, 'interest', movement_interest_amount + overdue_capital_interest_amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE movement_interest_amount + overdue_capital_interest_amount > 0
    UNION ALL
    SELECT g_movement_id, 'FeePaid', movement_commissions_amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE movement_commissions_amount > 0
    UNION ALL
    SELECT g_movement_id, 'Mail Exp', mail_expenses_amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE mail_expenses_amount > 0
    UNION ALL
    SELECT g_movement_id, 'Gen Exp', other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount,
           transaction_date, contract_entity_branch_id, associated_contract_account_id, movement_sequence_id, user_audit_id
    FROM r WHERE other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount > 0
),
acc AS (
    SELECT concatenated_entity_branch_id AS b, account_id AS a,
           CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END AS ccy
    FROM accounts
    WHERE information_date = DATE '2022-06-15'
),
booked AS (
    SELECT l.*, acc.ccy,
           CASE WHEN regexp_full_match(l.movement_sequence_id,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
                THEN date_trunc('second', try_strptime(l.movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS ts
    FROM lines l
    LEFT JOIN acc ON l.contract_entity_branch_id = acc.b AND l.associated_contract_account_id = acc.a
)
SELECT
    g_movement_id,
    g_detail_loan_type,
    CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
    CAST(NULL AS VARCHAR) AS g_banking_operation_id,
    CAST(NULL AS VARCHAR) AS gf_local_account_contract_id,
    CAST(amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
    ccy AS g_detail_loan_currency_id,
    transaction_date AS gf_operation_date,
    ts AS gf_opern_audit_insert_date,
    ts AS gf_operational_audit_date,
    user_audit_id AS gf_audit_operuser_id,
    CAST(NULL AS VARCHAR) AS gf_user_audit_id,
    ts AS gf_audit_date,
    current_date AS gf_cutoff_date
FROM booked
)
UNION ALL
SELECT * FROM (
WITH mv AS (
    SELECT
        'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id AS g_movement_id,
        *
    FROM movements
    WHERE transaction_date = DATE '2022-06-15'
),
cat AS (
    SELECT substring(gf_catalog_val_id, 1, 2) AS code,
           regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS label
    FROM catalog_values
    WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
),
lab AS (
    SELECT mv.*, cat.label FROM mv JOIN cat ON mv.concept_id = cat.code
),
acc AS (
    SELECT concatenated_entity_branch_id AS b, account_id AS a,
           CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END AS ccy
    FROM accounts
    WHERE information_date = DATE '2022-06-15'
),
pairs AS (
    SELECT DISTINCT lab.g_movement_id, acc.ccy
    FROM lab
    LEFT JOIN acc ON lab.contract_entity_branch_id = acc.b AND lab.associated_contract_account_id = acc.a
),
booked AS (
    SELECT lab.*, pairs.ccy,
           CASE WHEN regexp_full_match(lab.movement_sequence_id,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}')
                THEN date_trunc('second', try_strptime(lab.movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f')) END AS ts
    FROM lab
    LEFT JOIN pairs ON lab.g_movement_id = pairs.g_movement_id
)
SELECT
    g_movement_id,
    label AS g_detail_loan_type,
    CAST(NULL AS VARCHAR) AS g_account_ref_move_id,
    CAST(NULL AS VARCHAR) AS g_banking_operation_id,
    CAST(NULL AS VARCHAR) AS gf_local_account_contract_id,
    CAST(movement_amount AS DECIMAL(21, 2)) AS gf_detail_loan_amount,
    ccy AS g_detail_loan_currency_id,
    transaction_date AS gf_operation_date,
    ts AS gf_opern_audit_insert_date,
    ts AS gf_operational_audit_date,
    user_audit_id AS gf_audit_operuser_id,
    CAST(NULL AS VARCHAR) AS gf_user_audit_id,
    ts AS gf_audit_date,
    current_date AS gf_cutoff_date
FROM booked
)
