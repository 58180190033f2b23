-- Movement ids that two or more distinct accounts produce, per source.
WITH ids AS (
    SELECT 'receipts' AS source, 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
           contract_entity_branch_id AS b, associated_contract_account_id AS a
    FROM receipts
    UNION ALL
    SELECT 'movements', 'MX' || substring(contract_entity_branch_id, 1, 4) || '54' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || concept_id,
           contract_entity_branch_id, associated_contract_account_id
    FROM movements
)
SELECT source, g_movement_id, count(DISTINCT (b, a)) AS account_pairs, count(*) AS row_count
FROM ids WHERE g_movement_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT (b, a)) >= 2
