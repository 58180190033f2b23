-- Each receipt with the currencies of its account's latest snapshot on or before its date.
WITH as_of AS (
    SELECT r.contract_entity_branch_id, r.associated_contract_account_id, r.transaction_date, r.movement_sequence_id,
           (SELECT max(a.information_date) FROM accounts a
            WHERE a.concatenated_entity_branch_id = r.contract_entity_branch_id
              AND a.account_id = r.associated_contract_account_id AND a.information_date <= r.transaction_date) AS snapshot_date
    FROM receipts r
)
SELECT as_of.*, CASE WHEN trim(a.currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(a.currency_id, ' ') END AS g_detail_loan_currency_id
FROM as_of LEFT JOIN accounts a
    ON a.concatenated_entity_branch_id = as_of.contract_entity_branch_id
   AND a.account_id = as_of.associated_contract_account_id AND a.information_date = as_of.snapshot_date
