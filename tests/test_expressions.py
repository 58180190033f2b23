"""Edge cases of the column expressions; values are made up for the test."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from loanbook.functions import audit_timestamp, catalog_label, concept_code, normalize_currency, receipt_key


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).collect()[0].v


def test_branch_split_takes_nine_characters_after_the_entity(spark):
    schema = ("contract_entity_branch_id string, associated_contract_account_id string, gl_account_date date, "
              "movement_sequence_id string, settlement_date date")
    day = dt.date(2022, 6, 15)
    long = _one(spark, receipt_key(), schema, ("ABCDEFGHIJKLMNOP", "X", day, "S", day))
    assert long == "MXABCD14EFGHIJKLMX2022-06-15S2022-06-15"
    short = _one(spark, receipt_key(), schema, ("ABC", "X", day, "S", day))
    assert short == "MXABC14X2022-06-15S2022-06-15"
    a = _one(spark, receipt_key(), schema, ("10010001", "23", day, "S", day))
    b = _one(spark, receipt_key(), schema, ("100100012", "3", day, "S", day))
    assert a == b
    assert _one(spark, receipt_key(), schema, ("10010001", "23", day, None, day)) is None


def test_currency_trims_spaces_only_and_is_case_sensitive(spark):
    cases = {"MXP": "MXN", " MXP ": "MXN", "mxp": "mxp", "MXP\t": "MXP\t", "   ": "", "EUR ": "EUR", None: None}
    df = spark.createDataFrame([(k,) for k in cases], "currency_id string")
    got = {r.currency_id: r.v for r in df.select("currency_id", normalize_currency("currency_id").alias("v")).collect()}
    assert got == cases


def test_catalog_code_and_label(spark):
    df = spark.createDataFrame([("011", "01 PAGO"), ("7", "PAGO 1234567890"), (None, None)], "v string, d string")
    got = df.select(concept_code("v").alias("c"), catalog_label("d").alias("l")).collect()
    assert [(r.c, r.l) for r in got] == [("01", " PAGO"), ("7", "PAGO "), (None, None)]


def test_audit_stamp_shapes(spark):
    cases = {
        "2022-06-15-10.20.30.999999": dt.datetime(2022, 6, 15, 10, 20, 30),
        "2022-06-15-10.20.30.5": dt.datetime(2022, 6, 15, 10, 20, 30),
        "2022-06-15-10.20.30": None,
        "2022-06-15-10.20.30.123 ": None,
        " 2022-06-15-10.20.30.123": None,
        "2022-6-15-10.20.30.123456": None,
        "2022-02-30-10.20.30.123456": None,
        "2022-06-15-24.20.30.123456": None,
        "2022-06-15T10.20.30.123456": None,
        "BAD123": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", audit_timestamp("s").alias("v")).collect()}
    assert got == cases


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("MXP",)], "currency_id string").select(normalize_currency().alias("c"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    plan = out.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cutoff_defaults_to_the_run_date(spark):
    from loanbook.functions import cutoff_date

    row = spark.range(1).select(cutoff_date().alias("c"), F.current_date().alias("today"),
                                cutoff_date(dt.date(2022, 6, 16)).alias("p")).collect()[0]
    assert row.c == row.today and row.p == dt.date(2022, 6, 16)


def test_label_preview_keeps_the_first_55_of_60_labels(spark):
    from loanbook.operators.catalog import distinct_labels, label_preview
    from loanbook.schema import CATALOG_SCHEMA

    # Made-up catalog: sixty distinct descriptions, two that clean to the same label, one null.
    rows = [("C362", "D", f"{i:02d}1", f"LABEL {chr(65 + i // 26)}{chr(65 + i % 26)}") for i in range(60)]
    rows += [("C362", "D", "981", "LABEL AA 7"), ("C362", "D", "991", None), ("C362", "M", "971", "MONTHLY")]
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    assert distinct_labels(catalog).count() == 62
    preview = [r[0] for r in label_preview(catalog).collect()]
    assert len(preview) == 55 and preview[0] is None and preview[1] == "LABEL AA"


def test_wrong_branch_finds_no_currency(spark):
    from loanbook.operators.currency import attach_currency

    day = dt.date(2022, 6, 15)
    # Made-up line and snapshot row: the right account under another branch.
    lines = spark.createDataFrame([("10010002", "0000000001", day)],
                                  "contract_entity_branch_id string, associated_contract_account_id string, "
                                  "gf_operation_date date")
    snapshot = spark.createDataFrame([("10010001", "0000000001", "MXN", day)],
                                     "concatenated_entity_branch_id string, account_id string, currency_id string, "
                                     "information_date date")
    assert [r.g_detail_loan_currency_id for r in attach_currency(lines, snapshot).collect()] == [None]
