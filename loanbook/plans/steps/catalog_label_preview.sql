-- The first 55 distinct cleaned loan-catalog descriptions in code-point order, null first.
SELECT gf_catlg_field_value_es_desc FROM (
SELECT DISTINCT regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS gf_catlg_field_value_es_desc
FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
)
ORDER BY gf_catlg_field_value_es_desc COLLATE "binary" ASC NULLS FIRST
LIMIT 55
