"""A small hand-worked ledger: every row below is made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from loanbook.config import LedgerConfig
from loanbook.plans.ledger.booking import loan_ledger_day, movement_ledger_day, receipt_ledger_day
from loanbook.schema import INPUT_SCHEMAS, RECEIPT_AMOUNT_COLUMNS
from loanbook.sources.parquet import LedgerInputs
from tests.helpers import BRANCH, movement_row, receipt_row

DAY = dt.date(2022, 6, 15)
CFG = LedgerConfig(business_date=DAY, cutoff_date="2022-06-16")


@pytest.fixture(scope="module")
def inputs(spark):
    one = {c: Decimal("1.00") for c in RECEIPT_AMOUNT_COLUMNS}
    receipts = [
        receipt_row("A1", **one),
        receipt_row("A1", movement_capital_amount=Decimal("-5.00"), tax_over_interest_amount=Decimal("9.00"),
                 vat_commission_amount=None, movement_interest_amount=Decimal("4.00"),
                 overdue_capital_interest_amount=Decimal("-4.00")),
        receipt_row("A2", movement_interest_amount=Decimal("10.00"), overdue_capital_interest_amount=Decimal("-3.00")),
        receipt_row("A3", movement_capital_amount=Decimal("20.00"), settlement_date=None),
        receipt_row("A1", movement_capital_amount=Decimal("30.00"), transaction_date=dt.date(2022, 6, 14)),
    ]
    movements = [
        movement_row("A1", "01", "-8.00"),
        movement_row("A2", "02", "6.00"),
        movement_row("A1", "03", "1.00"),
        movement_row("A1", "04", "1.00"),
        movement_row("A4", "01", "0.00"),
        movement_row("A4", "01", "3.00", gl_account_date=None),
        movement_row("A1", "01", "2.00", movement_sequence_id="BAD"),
    ]
    accounts = [
        (BRANCH, "A1", "MXP ", DAY), (BRANCH, "A2", "USD", DAY), (BRANCH, "A2", "USD", DAY),
        (BRANCH, "A3", "EUR", dt.date(2022, 6, 14)), (BRANCH, "A4", "MXP", DAY), (BRANCH, "A4", "CAD", DAY),
    ]
    catalog = [
        ("C362", "D", "011", "01 PAGO"), ("C362", "D", "021", "CARGO1"), ("C362", "D", "022", "CARGO2"),
        ("C362", "M", "031", "MENSUAL"), ("C999", "D", "041", "OTRO"),
    ]
    return LedgerInputs(
        receipts=spark.createDataFrame(receipts, INPUT_SCHEMAS["receipts"]),
        movements=spark.createDataFrame(movements, INPUT_SCHEMAS["movements"]),
        accounts=spark.createDataFrame(accounts, INPUT_SCHEMAS["accounts"]),
        catalog=spark.createDataFrame(catalog, INPUT_SCHEMAS["catalog_values"]),
    )


def _lines(df):
    return sorted(
        (r.g_detail_loan_type, str(r.gf_detail_loan_amount), r.g_detail_loan_currency_id or "-") for r in df.collect()
    )


def test_receipt_half(inputs):
    got = _lines(receipt_ledger_day(inputs, CFG))
    assert got == sorted([
        ("capital", "1.00", "MXN"), ("taxes", "5.00", "MXN"), ("interest", "2.00", "MXN"),
        ("FeePaid", "1.00", "MXN"), ("Mail Exp", "1.00", "MXN"), ("Gen Exp", "3.00", "MXN"),
        ("interest", "7.00", "USD"), ("interest", "7.00", "USD"), ("capital", "20.00", "-"),
    ])


def test_movement_half(inputs):
    got = _lines(movement_ledger_day(inputs, CFG))
    assert got == sorted([
        (" PAGO", "-8.00", "MXN"), ("CARGO", "6.00", "USD"), ("CARGO", "6.00", "USD"),
        (" PAGO", "0.00", "MXN"), (" PAGO", "0.00", "CAD"), (" PAGO", "3.00", "-"), (" PAGO", "2.00", "MXN"),
    ])


def test_whole_ledger(inputs):
    rows = loan_ledger_day(inputs, CFG).collect()
    assert len(rows) == 16
    ids = {r.g_movement_id for r in rows}
    assert "MX1001140001A12022-06-152022-06-15-10.20.30.9999992022-06-15" in ids
    assert "MX1001540001A12022-06-152022-06-15-10.20.30.99999901" in ids
    for r in rows:
        assert r.gf_audit_operuser_id == "U1"
        assert r.g_account_ref_move_id is None and r.g_banking_operation_id is None
        assert r.gf_local_account_contract_id is None and r.gf_user_audit_id is None
        assert r.gf_opern_audit_insert_date == r.gf_operational_audit_date == r.gf_audit_date
        assert r.gf_operation_date == DAY and r.gf_cutoff_date == dt.date(2022, 6, 16)
    stamps = {r.gf_audit_date for r in rows}
    assert stamps == {dt.datetime(2022, 6, 15, 10, 20, 30), None}
    assert sum(1 for r in rows if r.gf_audit_date is None) == 1
    assert sum(1 for r in rows if r.g_movement_id is None) == 2


def test_empty_business_date_keeps_all_columns(inputs):
    df = loan_ledger_day(inputs, LedgerConfig(business_date="1999-01-01"))
    assert df.count() == 0
    assert len(df.columns) == 14


def test_inputs_from_separate_paths(spark):
    from loanbook.sources.parquet import table_path
    from tests.conftest import data_folder

    folder = data_folder("sf0.001")
    inputs = LedgerInputs.from_paths(
        spark,
        receipts=table_path(folder, "receipts"),
        movements=table_path(folder, "movements"),
        accounts=table_path(folder, "accounts"),
        catalog=table_path(folder, "catalog_values"),
    )
    same = LedgerInputs.read(spark, folder)
    cfg = LedgerConfig(cutoff_date="2022-07-01")
    assert loan_ledger_day(inputs, cfg).count() == loan_ledger_day(same, cfg).count() > 0
