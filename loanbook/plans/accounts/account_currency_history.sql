-- Runs of consecutive snapshot dates with the same currency set, per account.
WITH sets AS (
    SELECT information_date, concatenated_entity_branch_id, account_id,
           list_sort(list_distinct(list(CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END))) AS vals,
           bool_or((CASE WHEN trim(currency_id, ' ') = 'MXP' THEN 'MXN' ELSE trim(currency_id, ' ') END) IS NULL) AS has_null, count(*) AS snapshot_rows
    FROM accounts GROUP BY information_date, concatenated_entity_branch_id, account_id
),
csets AS (
    SELECT *, CASE WHEN has_null THEN list_concat([NULL::VARCHAR], vals) ELSE vals END AS currencies FROM sets
),
marked AS (
    SELECT *, CASE WHEN lag(currencies) OVER w IS NOT DISTINCT FROM currencies THEN 0 ELSE 1 END AS start
    FROM csets WINDOW w AS (PARTITION BY concatenated_entity_branch_id, account_id ORDER BY information_date)
),
runs AS (
    SELECT *, sum(start) OVER (PARTITION BY concatenated_entity_branch_id, account_id ORDER BY information_date
                              ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT concatenated_entity_branch_id, account_id, min(information_date) AS valid_from, max(information_date) AS valid_to,
       CAST(count(*) AS INTEGER) AS snapshot_days, first(currencies) AS currencies
FROM runs GROUP BY concatenated_entity_branch_id, account_id, run
