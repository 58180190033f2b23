-- Every account snapshot row with its normalized currency.
SELECT concatenated_entity_branch_id, account_id, information_date, currency_id,
       CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END AS g_detail_loan_currency_id
FROM accounts
