-- Movements whose concept code has no daily loan-catalog entry.
WITH codes AS (
    SELECT DISTINCT substring(gf_catalog_val_id, 1, 2) AS code FROM catalog_values
    WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
)
SELECT transaction_date, concept_id, count(*) AS movement_rows, sum(movement_amount) AS total_amount
FROM movements m
WHERE m.concept_id IS NULL OR m.concept_id NOT IN (SELECT code FROM codes WHERE code IS NOT NULL)
GROUP BY ALL
