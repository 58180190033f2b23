-- Concept codes shared by two or more daily loan-catalog entries.
SELECT substring(gf_catalog_val_id, 1, 2) AS concept_code, count(*) AS catalog_rows,
       list_sort(list_distinct(list(regexp_replace(gf_catlg_field_value_es_desc, '[0-9]', '', 'g')))) AS labels
FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
GROUP BY 1 HAVING count(*) >= 2
