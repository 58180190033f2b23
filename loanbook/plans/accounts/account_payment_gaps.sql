-- Days without a payment per account, between its first and last snapshot.
WITH opened AS (
    SELECT concatenated_entity_branch_id AS b, account_id AS a, min(information_date) AS first_date, max(information_date) AS last_date
    FROM accounts GROUP BY ALL
), calendar AS (
    SELECT b, a, first_date, last_date, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS day FROM opened
), paid AS (
    SELECT DISTINCT contract_entity_branch_id AS b, associated_contract_account_id AS a, transaction_date AS day, true AS paid
    FROM receipts
    WHERE movement_capital_amount > 0 OR movement_commissions_amount > 0 OR mail_expenses_amount > 0
       OR movement_interest_amount + overdue_capital_interest_amount > 0
       OR other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount > 0
       OR tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount
          + vat_life_damage_insrnc_amount > 0
), runs AS (
    -- Days up to the next payment share the number of payments so far.
    SELECT *, count(paid) OVER (PARTITION BY b, a ORDER BY day) AS run FROM calendar LEFT JOIN paid USING (b, a, day)
), lengths AS (
    SELECT b, a, first_date, last_date, run, count(paid) AS payments, max(CASE WHEN paid THEN day END) AS paid_on,
           count(*) - count(paid) AS unpaid
    FROM runs GROUP BY ALL
)
SELECT b AS concatenated_entity_branch_id, a AS account_id, first_date, last_date, CAST(sum(payments) AS INTEGER) AS payment_days,
       max(paid_on) AS last_payment_date, CAST(arg_max(unpaid, run) AS INTEGER) AS days_unpaid, CAST(max(unpaid) AS INTEGER) AS longest_gap
FROM lengths GROUP BY b, a, first_date, last_date
