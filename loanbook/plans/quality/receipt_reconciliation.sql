-- Per receipt id and date: amounts carried, amounts booked, and what was left out.
WITH rows AS (
    SELECT transaction_date,
           'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS g_movement_id,
           coalesce(movement_capital_amount, 0) + coalesce(movement_interest_amount, 0) + coalesce(tax_over_interest_amount, 0) + coalesce(vat_commission_amount, 0) + coalesce(vat_email_expenses_amount, 0) + coalesce(vat_other_expenses_amount, 0) + coalesce(vat_life_damage_insrnc_amount, 0) + coalesce(overdue_capital_interest_amount, 0) + coalesce(movement_commissions_amount, 0) + coalesce(mail_expenses_amount, 0) + coalesce(other_expenses_amount, 0) + coalesce(insurance_expense_life_amount, 0) + coalesce(damage_insurance_expns_amount, 0) AS carried,
           CASE WHEN movement_capital_amount > 0 THEN movement_capital_amount ELSE 0 END + CASE WHEN tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount > 0 THEN tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount + vat_other_expenses_amount + vat_life_damage_insrnc_amount ELSE 0 END + CASE WHEN movement_interest_amount + overdue_capital_interest_amount > 0 THEN movement_interest_amount + overdue_capital_interest_amount ELSE 0 END + CASE WHEN movement_commissions_amount > 0 THEN movement_commissions_amount ELSE 0 END + CASE WHEN mail_expenses_amount > 0 THEN mail_expenses_amount ELSE 0 END + CASE WHEN other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount > 0 THEN other_expenses_amount + insurance_expense_life_amount + damage_insurance_expns_amount ELSE 0 END AS booked
    FROM receipts
)
SELECT transaction_date, g_movement_id, count(*) AS source_rows,
       CAST(sum(carried) AS DECIMAL(38, 2)) AS source_total,
       CAST(sum(booked) AS DECIMAL(38, 2)) AS booked_total,
       CAST(sum(carried) - sum(booked) AS DECIMAL(38, 2)) AS unbooked
FROM rows GROUP BY ALL
