"""Approximate jobs checked against exact answers computed by DuckDB."""

import datetime as dt
from bisect import bisect_left, bisect_right
from decimal import Decimal

from loanbook.config import RECEIPT_COMPONENTS
from loanbook.operators.anomalies import score_amounts
from loanbook.plans.reports import jobs
from tests.conftest import data_folder
from tests.helpers import duck

LINES_SQL = """
SELECT t, amount FROM (
    SELECT 'capital' AS t, movement_capital_amount AS amount FROM receipts
    UNION ALL SELECT 'taxes', tax_over_interest_amount + vat_commission_amount + vat_email_expenses_amount
                              + vat_other_expenses_amount + vat_life_damage_insrnc_amount FROM receipts
    UNION ALL SELECT 'interest', movement_interest_amount + overdue_capital_interest_amount FROM receipts
    UNION ALL SELECT 'FeePaid', movement_commissions_amount FROM receipts
    UNION ALL SELECT 'Mail Exp', mail_expenses_amount FROM receipts
    UNION ALL SELECT 'Gen Exp', other_expenses_amount + insurance_expense_life_amount
                                + damage_insurance_expns_amount FROM receipts
) WHERE amount > 0
"""


def _within_rank(sorted_values, value, q, slack=0.01):
    n = len(sorted_values)
    lo, hi = bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value)
    if lo > hi:
        return False
    target = q * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack * n + 1


def test_distinct_accounts_within_five_percent(spark):
    path = data_folder("sf0.01")
    exact = dict(duck(path).execute(
        "SELECT transaction_date, count(DISTINCT (contract_entity_branch_id, associated_contract_account_id)) "
        "FILTER (WHERE associated_contract_account_id IS NOT NULL) FROM receipts GROUP BY 1"
    ).fetchall())
    rows = dict(duck(path).execute("SELECT transaction_date, count(*) FROM receipts GROUP BY 1").fetchall())
    got = jobs.approx_distinct_accounts(spark, path).collect()
    assert {r.transaction_date for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_accounts - exact[r.transaction_date]) <= 0.05 * exact[r.transaction_date]
        assert r.receipt_rows == rows[r.transaction_date]


def test_amount_quantiles_are_observed_values_of_the_right_rank(spark):
    path = data_folder("sf0.01")
    by_type = {}
    for t, amount in duck(path).execute(LINES_SQL).fetchall():
        by_type.setdefault(t, []).append(amount)
    got = jobs.approx_amount_quantiles(spark, path).collect()
    assert {r.g_detail_loan_type for r in got} == set(by_type)
    for r in got:
        values = sorted(by_type[r.g_detail_loan_type])
        assert r.line_count == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            assert _within_rank(values, v, q)


def test_audit_lag_quantiles(spark):
    path = data_folder("sf0.01")
    stamp = (
        "CASE WHEN regexp_full_match(movement_sequence_id, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}\\.[0-9]{1,6}') "
        "THEN try_strptime(movement_sequence_id, '%Y-%m-%d-%H.%M.%S.%f') END"
    )
    lags = {}
    for source in ("receipts", "movements"):
        sql = (f"SELECT epoch(date_trunc('second', {stamp})) - epoch(CAST(transaction_date AS TIMESTAMP)) "
               f"FROM {source} WHERE ({stamp}) IS NOT NULL")
        lags[source] = sorted(int(x[0]) for x in duck(path).execute(sql).fetchall())
    got = jobs.audit_lag_quantiles(spark, path).collect()
    assert {r.source for r in got} == {"receipts", "movements"}
    for r in got:
        values = lags[r.source]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            assert v in set(values)
            assert _within_rank(values, v, q)


def test_anomaly_scores_flag_an_amount_a_million_times_typical(spark):
    # Made-up history of one account: nine ordinary payments and one typed a million times too large.
    day = dt.date(2022, 6, 15)
    amounts = ["10.00", "11.00", "12.00", "9.00", "10.00", "10.50", "9.50", "11.50", "10.00", "10000000.00"]
    rows = [("receipts", "10010001", "0000000042", "capital", day, f"s{i}", float(Decimal(a)))
            for i, a in enumerate(amounts)]
    obs = spark.createDataFrame(
        rows,
        "source string, contract_entity_branch_id string, associated_contract_account_id string, kind string, "
        "transaction_date date, movement_sequence_id string, amount double",
    )
    flagged = {r.movement_sequence_id for r in score_amounts(obs).where("is_outlier").collect()}
    assert flagged == {"s9"}


def test_anomaly_scores_cover_every_amount(spark):
    path = data_folder("sf0.01")
    scored = jobs.amount_anomaly_scores(spark, path)
    known = [f"(coalesce({', '.join(terms)}) IS NOT NULL)::int" for _, terms in RECEIPT_COMPONENTS]
    components = duck(path).execute(f"SELECT sum({' + '.join(known)}) FROM receipts").fetchall()[0][0]
    movements = duck(path).execute("SELECT count(movement_amount) FROM movements").fetchall()[0][0]
    assert scored.where("source = 'receipts'").count() == components
    assert scored.where("source = 'movements'").count() == movements
    huge = {r[0] for r in duck(path).execute(
        "SELECT movement_sequence_id FROM receipts WHERE abs(movement_capital_amount) > 1000000000"
    ).fetchall()}
    flagged = {r.movement_sequence_id for r in scored.where("is_outlier AND kind = 'capital'").collect()}
    assert huge and huge <= flagged


def test_anomaly_scores_flag_a_reversal_of_a_row_without_account(spark):
    # Made-up rows without an account: ordinary payments, a zero and one reversal a million times typical.
    amounts = [10.0, 11.0, 12.0, 9.0, 0.0, -10000000.0]
    rows = [("receipts", "10010001", None, "capital", dt.date(2022, 6, 15), f"s{i}", a) for i, a in enumerate(amounts)]
    obs = spark.createDataFrame(
        rows,
        "source string, contract_entity_branch_id string, associated_contract_account_id string, kind string, "
        "transaction_date date, movement_sequence_id string, amount double",
    )
    scored = score_amounts(obs).collect()
    assert len(scored) == len(amounts)
    assert {r.movement_sequence_id for r in scored if r.is_outlier} == {"s5"}
