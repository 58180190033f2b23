-- Account-days whose snapshot rows carry two or more currencies (null counts).
WITH sets AS (
    SELECT information_date, concatenated_entity_branch_id, account_id,
           list_sort(list_distinct(list(CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END))) AS vals,
           bool_or((CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END) IS NULL) AS has_null, count(*) AS snapshot_rows
    FROM accounts GROUP BY information_date, concatenated_entity_branch_id, account_id
),
csets AS (
    SELECT *, CASE WHEN has_null THEN list_concat([NULL::VARCHAR], vals) ELSE vals END AS currencies FROM sets
)
SELECT information_date, concatenated_entity_branch_id, account_id, currencies, snapshot_rows
FROM csets WHERE len(currencies) >= 2
