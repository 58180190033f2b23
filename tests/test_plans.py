"""The physical plans the jobs are built to get."""

import contextlib
import io
import re

from loanbook.config import LedgerConfig
from loanbook.operators.currency import GATHERED_JOIN_SETTINGS
from loanbook.plans.ledger import jobs as ledger
from loanbook.plans.ledger.booking import book_receipts, loan_ledger_all_dates, movement_totals, receipt_totals
from loanbook.plans.steps import jobs as steps
from loanbook.session import session_settings
from loanbook.sources.parquet import LedgerInputs
from tests.conftest import data_folder


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_receipt_ledger_scans_receipts_once_with_pushed_day_filter(spark):
    df = ledger.receipt_ledger(spark, data_folder("sf0.001"), cutoff_date="2022-07-01")
    text = _formatted(df)
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*receipts\.parquet\]", text)
    assert len(scans) == 1
    assert "EqualTo(transaction_date,2022-06-15)" in text
    assert "Expand" in text


def test_catalog_join_is_broadcast_and_nothing_runs_in_python(spark):
    df = ledger.loan_ledger(spark, data_folder("sf0.001"), cutoff_date="2022-07-01")
    text = _formatted(df)
    assert "BroadcastHashJoin Inner" in text
    assert "EqualTo(g_catalog_id,C362)" in text and "EqualTo(gf_frequency_type,D)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_key_job_reads_only_the_columns_it_needs(spark):
    text = _formatted(steps.receipt_key(spark, data_folder("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "movement_capital_amount" not in schema
    assert "settlement_date" in schema


def test_six_components_cost_one_scan(spark):
    df = steps.receipt_components(spark, data_folder("sf0.001"))
    text = _formatted(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.MULTILINE)) == 1


def test_day_filter_prunes_date_partitioned_inputs(spark, scratch):
    from loanbook.sources.parquet import read_table
    from tests.helpers import spark_rows

    folder = data_folder("sf0.001")
    for name, column in (("receipts", "transaction_date"), ("movements", "transaction_date"),
                         ("accounts", "information_date")):
        read_table(spark, folder, name).write.partitionBy(column).parquet(f"{scratch}/{name}.parquet")
    read_table(spark, folder, "catalog_values").write.parquet(f"{scratch}/catalog_values.parquet")
    df = ledger.loan_ledger(spark, scratch, cutoff_date="2022-07-01")
    text = _formatted(df)
    assert re.search(r"PartitionFilters: \[[^\]]*transaction_date[^\]]*= 2022-06-15", text)
    assert re.search(r"PartitionFilters: \[[^\]]*information_date[^\]]*= 2022-06-15", text)
    assert spark_rows(df) == spark_rows(ledger.loan_ledger(spark, folder, cutoff_date="2022-07-01"))


def test_busy_account_is_split_across_tasks(spark, scratch):
    """With several input files, adaptive execution splits the busy account's join partition."""
    from loanbook.sources.parquet import read_table

    folder = data_folder("sf0.01")
    read_table(spark, folder, "receipts").repartition(8).write.parquet(f"{scratch}/receipts.parquet")
    for name in ("movements", "accounts", "catalog_values"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        df = ledger.receipt_ledger(spark, scratch, cutoff_date="2022-07-01")
        df.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        final = out.getvalue().split("== Initial Plan ==")[0]
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in final


def test_dates_are_gathered_before_receipts_become_lines(spark):
    ledger = loan_ledger_all_dates(LedgerInputs.read(spark, data_folder()), LedgerConfig(), by_date=True)
    plan = ledger._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Expand") < plan.index("RebalancePartitions")


def test_receipts_gathered_by_date_are_moved_once(spark):
    inputs = LedgerInputs.read(spark, data_folder())
    with session_settings(spark, GATHERED_JOIN_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = book_receipts(inputs.receipts, inputs.accounts, LedgerConfig(), by_date=True)
        plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2  # the receipts and the snapshots


def test_receipts_gathered_by_date_are_not_sorted_to_find_small_snapshots(spark):
    inputs = LedgerInputs.read(spark, data_folder())
    shuffled = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, GATHERED_JOIN_SETTINGS | shuffled):
        lines = book_receipts(inputs.receipts, inputs.accounts, LedgerConfig(), by_date=True)
        lines.collect()
        plan = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_totals_move_receipts_and_movements_once_to_find_their_currency(spark):
    inputs, cfg = LedgerInputs.read(spark, data_folder()), LedgerConfig()
    receipts = receipt_totals(inputs.receipts, inputs.accounts, cfg)
    movements = movement_totals(inputs.movements, inputs.catalog, inputs.accounts, cfg)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = [totals._jdf.queryExecution().executedPlan().toString() for totals in (receipts, movements)]
    # The receipts, the snapshots and the totals; for movements also the catalog and the currencies of each movement id.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [3, 11]
