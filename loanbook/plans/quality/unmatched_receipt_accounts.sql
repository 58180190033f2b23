-- Receipt keys with no row in the same day's account snapshot.
SELECT transaction_date, contract_entity_branch_id, associated_contract_account_id, count(*) AS receipt_rows
FROM receipts r
WHERE NOT EXISTS (
    SELECT 1 FROM accounts a
    WHERE a.information_date = r.transaction_date AND a.concatenated_entity_branch_id = r.contract_entity_branch_id
      AND a.account_id = r.associated_contract_account_id
)
GROUP BY ALL
