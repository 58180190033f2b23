-- Share of each catalog label among the labelled movements of every date.
WITH cat AS (
    SELECT substring(gf_catalog_val_id, 1, 2) AS code,
           regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS label
    FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
),
lab AS (
    SELECT 'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id AS g_movement_id,
           cat.label AS g_detail_loan_type, contract_entity_branch_id, associated_contract_account_id,
           movement_amount AS gf_detail_loan_amount, transaction_date AS gf_operation_date
    FROM movements JOIN cat ON movements.concept_id = cat.code
),
per_label AS (
    SELECT gf_operation_date, g_detail_loan_type, count(*) AS line_count, sum(gf_detail_loan_amount) AS total_amount
    FROM lab GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY gf_operation_date) AS share_of_day
FROM per_label
