-- Every catalog row with its description stripped of digits.
SELECT g_catalog_id, gf_frequency_type, gf_catalog_val_id,
       regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g') AS label
FROM catalog_values
