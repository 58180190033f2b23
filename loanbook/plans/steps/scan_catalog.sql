-- Daily entries of the loan catalog C362.
SELECT * FROM catalog_values WHERE g_catalog_id = 'C362' AND gf_frequency_type = 'D'
