-- Per branch and date: receipts, distinct paying accounts, capital received, null capitals.
SELECT contract_entity_branch_id, transaction_date, count(*) AS receipt_rows,
       count(DISTINCT associated_contract_account_id) AS distinct_accounts,
       sum(movement_capital_amount) AS capital_total, count(*) FILTER (WHERE movement_capital_amount IS NULL) AS null_capital_rows
FROM receipts GROUP BY contract_entity_branch_id, transaction_date
