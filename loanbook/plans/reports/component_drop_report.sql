-- Per date and component: receipts booked, dropped for a null term, dropped as not positive.
WITH states AS (
    SELECT transaction_date, 'capital' AS g_detail_loan_type, movement_capital_amount AS amount FROM receipts
    UNION ALL
    SELECT transaction_date, 'taxes' AS g_detail_loan_type, tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount AS amount FROM receipts
    UNION ALL
    SELECT transaction_date, 'interest' AS g_detail_loan_type, movement_interest_amount + overdue_capital_interest_amount AS amount FROM receipts
    UNION ALL
    SELECT transaction_date, 'FeePaid' AS g_detail_loan_type, movement_commissions_amount AS amount FROM receipts
    UNION ALL
    SELECT transaction_date, 'Mail Exp' AS g_detail_loan_type, mail_expenses_amount AS amount FROM receipts
    UNION ALL
    SELECT transaction_date, 'Gen Exp' AS g_detail_loan_type, other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount AS amount FROM receipts
)
SELECT transaction_date, g_detail_loan_type,
       count(*) FILTER (WHERE amount > 0) AS kept_count,
       count(*) FILTER (WHERE amount IS NULL) AS null_count,
       count(*) FILTER (WHERE amount <= 0) AS nonpositive_count
FROM states GROUP BY ALL
