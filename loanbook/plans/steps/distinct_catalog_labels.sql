-- Distinct cleaned descriptions of the daily loan catalog.
SELECT DISTINCT regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS gf_catlg_field_value_es_desc
FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
