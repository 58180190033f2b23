-- Accounts linked through shared receipt ids, with the smallest account of their group.
WITH RECURSIVE keyed AS (
    SELECT DISTINCT 'MX' || substring(contract_entity_branch_id, 1, 4) || '14' || substring(contract_entity_branch_id, 5, 9)
            || associated_contract_account_id || CAST(gl_account_date AS VARCHAR) || movement_sequence_id
            || CAST(settlement_date AS VARCHAR) AS k,
           contract_entity_branch_id AS b, associated_contract_account_id AS a
    FROM receipts WHERE associated_contract_account_id IS NOT NULL
),
links AS (
    SELECT DISTINCT x.b AS xb, x.a AS xa, y.b AS yb, y.a AS ya
    FROM keyed x JOIN keyed y ON x.k = y.k
    WHERE x.k IS NOT NULL AND (x.b <> y.b OR x.a <> y.a)
),
reach(sb, sa, tb, ta) AS (
    SELECT xb, xa, yb, ya FROM links
    UNION
    SELECT r.sb, r.sa, l.yb, l.ya FROM reach r JOIN links l ON r.tb = l.xb AND r.ta = l.xa
),
labelled AS (
    SELECT sb, sa, min(least(tb || chr(1) || ta, sb || chr(1) || sa)) AS label FROM reach GROUP BY sb, sa
)
SELECT sb AS contract_entity_branch_id, sa AS associated_contract_account_id,
       split_part(label, chr(1), 1) AS group_branch, split_part(label, chr(1), 2) AS group_account
FROM labelled
