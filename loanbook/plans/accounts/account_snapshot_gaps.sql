-- Days between an account's first and last snapshot on which it has none.
WITH span AS (
    SELECT concatenated_entity_branch_id, account_id, min(information_date) AS f, max(information_date) AS l
    FROM accounts GROUP BY ALL
),
cal AS (
    SELECT concatenated_entity_branch_id, account_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT concatenated_entity_branch_id, account_id, d AS missing_date
FROM cal
WHERE NOT EXISTS (
    SELECT 1 FROM accounts a WHERE a.concatenated_entity_branch_id = cal.concatenated_entity_branch_id
      AND a.account_id = cal.account_id AND a.information_date = cal.d
)
