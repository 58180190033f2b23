-- Every branch and account of receipts or movements that is no known account, with the one that it means.
WITH known AS (
    SELECT DISTINCT concatenated_entity_branch_id AS branch, account_id AS account, trim(concatenated_entity_branch_id, ' ') AS b,
           trim(account_id, ' ') AS a, CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END AS filled
    FROM accounts
), used AS (
    SELECT branch, account, count(*) FILTER (source = 'r') AS receipt_rows, count(*) FILTER (source = 'm') AS movement_rows,
           trim(branch, ' ') AS b, trim(account, ' ') AS a, CASE WHEN length(a) < 10 THEN lpad(a, 10, '0') ELSE a END AS filled
    FROM (SELECT contract_entity_branch_id AS branch, associated_contract_account_id AS account, 'r' AS source FROM receipts
          UNION ALL SELECT contract_entity_branch_id, associated_contract_account_id, 'm' FROM movements)
    WHERE account IS NOT NULL AND (branch, account) NOT IN (SELECT (branch, account) FROM known)
    GROUP BY branch, account
), fits AS (
    SELECT u.branch, u.account, 1 AS rule, k.branch AS kb, k.account AS ka FROM used u JOIN known k ON u.b = k.b AND u.filled = k.filled
    UNION ALL SELECT u.branch, u.account, 2, k.branch, k.account FROM used u JOIN known k ON u.b || u.a = k.b || k.a
    UNION ALL SELECT u.branch, u.account, 3, k.branch, k.account FROM used u JOIN known k ON u.filled = k.filled
), best AS (
    SELECT branch, account, rule, count(*) AS candidates, min(kb) AS kb, min(ka) AS ka FROM fits GROUP BY branch, account, rule
    QUALIFY rule = min(rule) OVER (PARTITION BY branch, account)
)
SELECT used.branch AS contract_entity_branch_id, used.account AS associated_contract_account_id,
       CASE rule WHEN 1 THEN 'format' WHEN 2 THEN 'shifted' WHEN 3 THEN 'branch' END AS rule, coalesce(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN kb END AS repaired_branch, CASE WHEN candidates = 1 THEN ka END AS repaired_account,
       receipt_rows, movement_rows
FROM used LEFT JOIN best ON used.branch = best.branch AND used.account = best.account
