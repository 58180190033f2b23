-- Distinct (id, currency) pairs of the movement currency lookup of 2022-06-15.
WITH cat AS (
    SELECT substring(gf_catalog_val_id, 1, 2) AS code,
           regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS label
    FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
),
lab AS (
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id AS g_movement_id,
           cat.label AS g_detail_loan_type, concept_id, contract_entity_branch_id, associated_contract_account_id,
           movement_amount AS gf_detail_loan_amount, transaction_date AS gf_operation_date, movement_sequence_id,
           user_audit_id AS gf_audit_operuser_id
    FROM movements JOIN cat ON movements.concept_id = cat.code
    WHERE transaction_date = DATE '2022-06-15'
),
acc AS (
    SELECT concatenated_entity_branch_id AS b, account_id AS a, CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END AS ccy
    FROM accounts WHERE information_date = DATE '2022-06-15'
)
SELECT DISTINCT * FROM (
SELECT lab.g_movement_id, acc.ccy AS g_detail_loan_currency_id
FROM lab LEFT JOIN acc
    ON lab.contract_entity_branch_id = acc.b AND lab.associated_contract_account_id = acc.a
)
