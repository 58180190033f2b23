-- Per branch and date: capital received next to the previous calendar day's.
WITH daily AS (
    SELECT contract_entity_branch_id, transaction_date, sum(movement_capital_amount) AS capital_total
    FROM receipts GROUP BY ALL
)
SELECT d.contract_entity_branch_id, d.transaction_date, d.capital_total, p.capital_total AS previous_total,
       d.capital_total - p.capital_total AS change
FROM daily d LEFT JOIN daily p
    ON p.contract_entity_branch_id = d.contract_entity_branch_id AND p.transaction_date = d.transaction_date - 1
