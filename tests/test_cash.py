"""Reversals against a plain simulation, and what the forecast must keep to."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig
from loanbook.operators.reversals import matched_reversals
from loanbook.plans.ledger.booking import receipt_totals
from loanbook.plans.reports.cash import cash_in_forecast
from loanbook.schema import INPUT_SCHEMAS
from loanbook.sources.parquet import LedgerInputs, read_table
from tests.conftest import data_folder
from tests.helpers import receipt_row


def simulated(rows):
    """Reversals by date, each taking the latest open payment of its account and amount."""
    at = INPUT_SCHEMAS["receipts"].names.index
    branch, account, capital, day = map(at, ("contract_entity_branch_id", "associated_contract_account_id", "movement_capital_amount", "transaction_date"))
    rows = sorted({r for r in rows if r[capital]}, key=lambda r: (r[day], r[capital] < 0))
    open_payments, found = {}, Counter()
    for r in rows:
        payments = open_payments.setdefault((r[branch], r[account], abs(r[capital])), [])
        if r[capital] > 0:
            payments.append(r[day])
        else:
            found[r[branch], r[account], r[capital], r[day], payments.pop() if payments and r[account] is not None else None] += 1
    return found


def test_reversals_of_made_up_receipts(spark):
    random = np.random.default_rng(4)
    rows = [
        receipt_row(
            [None, "A1", "A2"][random.integers(3)], movement_capital_amount=Decimal(int(random.choice([-2, -1, -1, 0, 1, 1, 2]))),
            transaction_date=dt.date(2022, 6, int(random.integers(1, 12))), user_audit_id=f"U{random.integers(9)}",
        )
        for _ in range(400)
    ]
    found = matched_reversals(spark.createDataFrame(rows, INPUT_SCHEMAS["receipts"]))
    assert Counter(map(tuple, found.collect())) == simulated(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reversals_of_the_sample_tables(spark, folder):
    receipts = read_table(spark, data_folder(folder), "receipts")
    assert Counter(map(tuple, matched_reversals(receipts).collect())) == simulated(map(tuple, receipts.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_and_never_looks_ahead(spark, folder, scratch):
    path, last = data_folder(folder), dt.date(2022, 6, 23)
    found = cash_in_forecast(spark, path).collect()
    assert all(r.forecast_amount >= 0 for r in found)
    inputs = LedgerInputs.read(spark, path)
    totals = receipt_totals(inputs.receipts, inputs.accounts, LedgerConfig()).where(F.col("gf_operation_date") <= last)
    first = totals.agg(F.min("gf_operation_date")).first()[0]
    sums = totals.groupBy("g_detail_loan_currency_id").agg(F.sum("total_amount")).collect()
    means = {currency: float(total) / ((last - first).days + 1) for currency, total in sums}
    assert len(found) == 7 * len(means)
    error = sum(abs(r.forecast_amount - float(r.actual_amount)) for r in found)
    assert error <= sum(abs(means[r.g_detail_loan_currency_id] - float(r.actual_amount)) for r in found)
    for name in ("receipts", "accounts"):
        date = "transaction_date" if name == "receipts" else "information_date"
        read_table(spark, path, name).where(F.col(date) <= last).write.parquet(f"{scratch}/{name}.parquet")
    blind = {(r[0], r[1]): r.forecast_amount for r in cash_in_forecast(spark, scratch).collect()}
    assert blind == {(r[0], r[1]): r.forecast_amount for r in found}
