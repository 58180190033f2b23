-- Every catalog row with its two-character concept code.
SELECT g_catalog_id, gf_frequency_type, gf_catalog_val_id, substring(gf_catalog_val_id, 1, 2) AS concept_code
FROM catalog_values
