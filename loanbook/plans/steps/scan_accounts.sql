-- The account snapshot of exactly 2022-06-15.
SELECT concatenated_entity_branch_id, account_id, currency_id FROM accounts WHERE information_date = DATE '2022-06-15'
