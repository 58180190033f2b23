import datetime as dt
import glob
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.config import LedgerConfig
from loanbook.operators.components import component_lines
from loanbook.plans.ledger.booking import book_movements, book_receipts
from loanbook.schema import INPUT_SCHEMAS
from loanbook.sources.parquet import read_table
from loanbook.streaming import jobs
from tests.conftest import data_folder
from tests.helpers import spark_rows

CUTOFF = "2022-07-01"
SPLIT_DAY = dt.date(2022, 6, 14)


def _stage(spark, source, name, part):
    part.write.mode("append").parquet(f"{source}/{name}.parquet")


def _split(df):
    return df.where(F.col("transaction_date") <= F.lit(SPLIT_DAY)), df.where(F.col("transaction_date") > F.lit(SPLIT_DAY))


def _copy_static(spark, source, folder):
    for name in ("accounts", "catalog_values"):
        read_table(spark, folder, name).write.parquet(f"{source}/{name}.parquet")


def test_receipt_stream_restarts_to_batch_result(spark, scratch):
    folder, source = data_folder("sf0.001"), f"{scratch}/src"
    receipts = read_table(spark, folder, "receipts")
    first, second = _split(receipts)
    _copy_static(spark, source, folder)
    _stage(spark, source, "receipts", first)
    kwargs = dict(cutoff_date=CUTOFF, output_folder=f"{scratch}/out", checkpoint_folder=f"{scratch}/ck",
                  files_per_batch=1)
    jobs.ledger_stream_receipts(spark, source, **kwargs).count()
    before = set(glob.glob(f"{source}/receipts.parquet/*"))
    _stage(spark, source, "receipts", second)
    for file in set(glob.glob(f"{source}/receipts.parquet/*")) - before:  # files may arrive long after they were written
        os.utime(file, (time.time() - 10 * 86400,) * 2)
    streamed = jobs.ledger_stream_receipts(spark, source, **kwargs)
    batch = book_receipts(receipts, read_table(spark, folder, "accounts"), LedgerConfig(cutoff_date=CUTOFF))
    assert spark_rows(streamed) == spark_rows(batch)


def test_movement_stream_restarts_to_batch_result(spark, scratch):
    folder, source = data_folder("odd"), f"{scratch}/src"
    movements = read_table(spark, folder, "movements")
    first, second = _split(movements)
    _copy_static(spark, source, folder)
    _stage(spark, source, "movements", first)
    kwargs = dict(cutoff_date=CUTOFF, output_folder=f"{scratch}/out", checkpoint_folder=f"{scratch}/ck")
    jobs.ledger_stream_movements(spark, source, **kwargs).count()
    _stage(spark, source, "movements", second)
    streamed = jobs.ledger_stream_movements(spark, source, **kwargs)
    cfg = LedgerConfig(cutoff_date=CUTOFF)
    batch = book_movements(movements, read_table(spark, folder, "catalog_values"),
                           read_table(spark, folder, "accounts"), cfg)
    assert spark_rows(streamed) == spark_rows(batch)


def test_movement_stream_adds_currency_of_a_colliding_account_arriving_later(spark, scratch):
    # Made-up rows: branch 10010001 + account 23 and branch 100100012 + account 3 build the same id.
    day = dt.date(2022, 6, 15)
    source = f"{scratch}/src"
    accounts = spark.createDataFrame(
        [("10010001", "23", "USD", day), ("100100012", "3", "EUR", day)], INPUT_SCHEMAS["accounts"]
    )
    catalog = spark.createDataFrame([("C362", "D", "011", "01 PAGO")], INPUT_SCHEMAS["catalog_values"])
    row_a = ("10010001", "23", day, "2022-06-15-10.20.30.1", "01", day, "U1", Decimal("5.00"))
    row_b = ("100100012", "3", day, "2022-06-15-10.20.30.1", "01", day, "U2", Decimal("7.00"))
    accounts.write.parquet(f"{source}/accounts.parquet")
    catalog.write.parquet(f"{source}/catalog_values.parquet")
    schema = INPUT_SCHEMAS["movements"]
    kwargs = dict(cutoff_date=CUTOFF, output_folder=f"{scratch}/out", checkpoint_folder=f"{scratch}/ck")
    spark.createDataFrame([row_a], schema).write.mode("append").parquet(f"{source}/movements.parquet")
    assert jobs.ledger_stream_movements(spark, source, **kwargs).count() == 1
    spark.createDataFrame([row_b], schema).write.mode("append").parquet(f"{source}/movements.parquet")
    streamed = jobs.ledger_stream_movements(spark, source, **kwargs)
    got = sorted((r.gf_audit_operuser_id, r.g_detail_loan_currency_id) for r in streamed.collect())
    assert got == [("U1", "EUR"), ("U1", "USD"), ("U2", "EUR"), ("U2", "USD")]
    batch = book_movements(spark.createDataFrame([row_a, row_b], schema), catalog, accounts,
                           LedgerConfig(cutoff_date=CUTOFF))
    assert spark_rows(streamed) == spark_rows(batch)


def test_stream_totals_survive_restart(spark, scratch):
    folder, source = data_folder("sf0.001"), f"{scratch}/src"
    receipts = read_table(spark, folder, "receipts")
    first, second = _split(receipts)
    kwargs = dict(output_folder=f"{scratch}/out", checkpoint_folder=f"{scratch}/ck")
    _stage(spark, source, "receipts", first)
    jobs.stream_daily_totals(spark, source, **kwargs).count()
    _stage(spark, source, "receipts", second)
    streamed = jobs.stream_daily_totals(spark, source, **kwargs)
    lines = component_lines(receipts)
    batch = lines.groupBy("gf_operation_date", "g_detail_loan_type").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gf_detail_loan_amount").cast("decimal(31,2)")
    )
    assert spark_rows(streamed) == spark_rows(batch)


def test_stream_dedup_never_reemits_after_restart(spark, scratch):
    folder, source = data_folder("sf0.001"), f"{scratch}/src"
    receipts = read_table(spark, folder, "receipts")
    first, second = _split(receipts)
    kwargs = dict(output_folder=f"{scratch}/out", checkpoint_folder=f"{scratch}/ck")
    _stage(spark, source, "receipts", first)
    jobs.stream_receipts_dedup(spark, source, **kwargs).count()
    # Deliver the first half again, then the second half: repeats arriving late.
    _stage(spark, source, "receipts", first)
    _stage(spark, source, "receipts", second)
    streamed = jobs.stream_receipts_dedup(spark, source, **kwargs)
    assert spark_rows(streamed) == spark_rows(receipts.distinct())


def test_stream_totals_keep_their_state_in_many_tasks(spark, scratch, monkeypatch):
    queries, run = [], jobs.run_to_end
    monkeypatch.setattr(jobs, "run_to_end", lambda *args: queries.append(run(*args)))
    jobs.stream_daily_totals(spark, data_folder(), f"{scratch}/out", f"{scratch}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(queries[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [tracker.getStageInfo(s).numTasks for s in stages]


def test_streamed_lines_are_not_moved_once_booked(spark, scratch, monkeypatch):
    queries, run = [], jobs.run_to_end
    monkeypatch.setattr(jobs, "run_to_end", lambda *args: queries.append(run(*args)))
    jobs.ledger_stream_receipts(spark, data_folder(), "2022-07-01", f"{scratch}/out", f"{scratch}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    last = max(tracker.getJobIdsForGroup(str(queries[0].runId)))  # writes the lines; the snapshot is small enough to be broadcast
    assert len(tracker.getJobInfo(last).stageIds) == 1
