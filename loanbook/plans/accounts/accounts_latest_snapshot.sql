-- Each account's snapshot span and its currencies on its latest snapshot date.
WITH sets AS (
    SELECT information_date, concatenated_entity_branch_id, account_id,
           list_sort(list_distinct(list(CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END))) AS vals,
           bool_or((CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END) IS NULL) AS has_null, count(*) AS snapshot_rows
    FROM accounts GROUP BY information_date, concatenated_entity_branch_id, account_id
),
csets AS (
    SELECT *, CASE WHEN has_null THEN list_concat([NULL::VARCHAR], vals) ELSE vals END AS currencies FROM sets
)
SELECT concatenated_entity_branch_id, account_id, min(information_date) AS first_date, max(information_date) AS last_date,
       arg_max(currencies, information_date) AS currencies, CAST(count(*) AS INTEGER) AS snapshot_days
FROM csets GROUP BY ALL
