-- The movements of 2022-06-15 paired with every loan-catalog entry of their concept code.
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
)
SELECT * FROM lab
