import datetime as dt
import glob
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from loanbook.plans.storage import jobs
from loanbook.plans.storage.sharing import shareable_inputs
from loanbook.schema import INPUT_SCHEMAS
from loanbook.sources.parquet import read_table
from tests.conftest import data_folder
from tests.helpers import  receipt_row, spark_rows


def test_daily_write_replaces_only_its_date(spark, scratch):
    path, out = data_folder("sf0.001"), f"{scratch}/ledger"
    jobs.ledger_daily_write(spark, path, "2022-06-14", cutoff_date="2022-07-01", output_folder=out)
    other = sorted(glob.glob(f"{out}/gf_operation_date=2022-06-14/*"))
    stamps = {f: os.stat(f).st_mtime_ns for f in other}
    first = spark_rows(jobs.ledger_daily_write(spark, path, "2022-06-15", cutoff_date="2022-07-01", output_folder=out))
    again = jobs.ledger_daily_write(spark, path, "2022-06-15", cutoff_date="2022-07-01", output_folder=out)
    assert first == spark_rows(again)
    assert sorted(glob.glob(f"{out}/gf_operation_date=2022-06-14/*")) == other
    assert {f: os.stat(f).st_mtime_ns for f in other} == stamps
    assert jobs.ledger_dates(spark, out) == [jobs.as_date("2022-06-14"), jobs.as_date("2022-06-15")]


def test_legacy_layout_in_footer(spark, scratch):
    out = f"{scratch}/legacy"
    jobs.parquet_legacy_write(spark, data_folder("sf0.001"), output_folder=out, cutoff_date="2022-07-01")
    footer = pq.ParquetFile(sorted(glob.glob(f"{out}/*.parquet"))[0]).metadata
    assert b"org.apache.spark.legacyDateTime" in footer.metadata
    amount = footer.schema.column(footer.schema.names.index("gf_detail_loan_amount"))
    assert amount.physical_type == "FIXED_LEN_BYTE_ARRAY"


def test_legacy_calendar_round_trip(spark, scratch):
    from loanbook.sources.sinks import write_legacy_parquet

    # An ancient date that the legacy hybrid calendar rebases.
    df = spark.sql("SELECT DATE'1500-01-01' AS d, CAST(1.5 AS DECIMAL(17,2)) AS a")
    write_legacy_parquet(df, f"{scratch}/old")
    back = spark.read.parquet(f"{scratch}/old").collect()[0]
    assert str(back.d) == "1500-01-01"
    assert spark.conf.get("spark.sql.parquet.datetimeRebaseModeInWrite", None) != "LEGACY"


def test_empty_day_writes_readable_partition(spark, scratch):
    out = f"{scratch}/ledger"
    df = jobs.ledger_daily_write(spark, data_folder("sf0.001"), "1999-01-01", output_folder=out)
    assert df.count() == 0
    assert df.columns == list(jobs.LEDGER_COLUMNS)


def test_backfill_replaces_stale_partitions_and_keeps_its_cutoff(spark, scratch):
    source, out = f"{scratch}/source", f"{scratch}/ledger"
    for table in ("receipts", "movements", "accounts", "catalog_values"):
        rows = read_table(spark, data_folder("sf0.001"), table)
        # A made-up case: the one receipt of its day books nothing, since all its amounts are null.
        if table == "receipts":
            amounts = [c for c, kind in rows.dtypes if kind.startswith("decimal")]
            rows = rows.limit(1).withColumns({c: F.lit(None).cast("decimal(17,2)") for c in amounts})
            day = rows.first().transaction_date
        rows.limit(0 if table == "movements" else 10**6).write.parquet(f"{source}/{table}.parquet")
    stale = jobs.ledger_daily_write(spark, data_folder("sf0.001"), day, cutoff_date="2022-07-01", output_folder=out)
    assert stale.count() > 0
    assert jobs.ledger_backfill(spark, source, cutoff_date="2022-07-01", output_folder=out).count() == 0
    assert glob.glob(f"{out}/gf_operation_date={day}/*.parquet")
    with pytest.raises(ValueError):
        jobs.ledger_backfill(spark, source, cutoff_date="2022-07-02", output_folder=out)
    assert str(jobs.with_kept_cutoff(spark, f"{out}/{jobs.CUTOFF_FOLDER}", jobs.LedgerConfig()).cutoff) == "2022-07-01"


def test_audit_tells_whole_partial_stale_and_missing_partitions(spark, scratch):
    path, out = data_folder("sf0.001"), f"{scratch}/ledger"
    whole = jobs.ledger_daily_write(spark, path, "2022-06-13", output_folder=out).count()
    lines = jobs.ledger_daily_write(spark, path, "2022-06-14", output_folder=f"{scratch}/other")
    jobs.write_date_partition(lines.limit(lines.count() - 1), out, jobs.PARTITION, "2022-06-14")
    jobs.write_date_partition(lines.limit(2), out, jobs.PARTITION, "2022-05-31")
    found = {str(r.gf_operation_date): r for r in jobs.ledger_partition_audit(spark, path, out).collect()}
    assert (found["2022-06-13"].status, found["2022-06-13"].stored_line_count) == ("match", whole)
    assert found["2022-06-14"].status == "differs"
    assert found["2022-06-14"].fresh_line_count - found["2022-06-14"].stored_line_count == 1
    assert (found["2022-05-31"].status, found["2022-05-31"].fresh_line_count, found["2022-05-31"].fresh_amount) == ("extra", 0, None)
    assert (found["2022-06-15"].status, found["2022-06-15"].stored_line_count, found["2022-06-15"].stored_amount) == ("missing", 0, None)


def test_refresh_books_late_rows_and_leaves_other_dates_alone(spark, scratch):
    out, source = f"{scratch}/ledger", f"{scratch}/source"
    # Made-up arrivals: one receipt in time, one for the same date that arrives two days later, one on another date.
    receipts = [
        receipt_row("A1", movement_capital_amount=Decimal(1)),
        receipt_row("A1", movement_capital_amount=Decimal(2), transaction_date=dt.date(2022, 6, 14)),
        receipt_row("A1", movement_capital_amount=Decimal(4), movement_sequence_id="2022-06-17-01.01.01.000001"),
    ]
    for name, rows in {"receipts": receipts[:2], "movements": [], "accounts": [], "catalog_values": []}.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    jobs.ledger_backfill(spark, source, cutoff_date="2022-07-01", output_folder=out)
    untouched = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/gf_operation_date=2022-06-14/*")}
    spark.createDataFrame(receipts[2:], INPUT_SCHEMAS["receipts"]).write.mode("append").parquet(f"{source}/receipts.parquet")
    gained = jobs.ledger_late_refresh(spark, source, out).collect()
    assert [(r.gf_detail_loan_amount, r.copies_added, str(r.gf_cutoff_date)) for r in gained] == [(4, 1, "2022-07-01")]
    assert sorted(r.gf_detail_loan_amount for r in jobs.read_ledger(spark, out).collect()) == [1, 2, 4]
    assert {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/gf_operation_date=2022-06-14/*")} == untouched
    assert jobs.ledger_late_refresh(spark, source, out).count() == 0 and jobs.read_ledger(spark, out).count() == 3


def test_refresh_of_many_dates_replaces_each_of_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "OPEN_DATES", 2)
    out, source = f"{scratch}/ledger", f"{scratch}/source"
    # Made-up receipts of five dates, each arriving after the last run.
    late = [
        receipt_row("A1", movement_capital_amount=Decimal(day), transaction_date=dt.date(2022, 6, day), movement_sequence_id="2022-06-17-01.01.01.000001")
        for day in range(1, 6)
    ]
    for name, rows in {"receipts": late, "movements": [], "accounts": [], "catalog_values": []}.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    gained = jobs.ledger_late_refresh(spark, source, out, cutoff_date="2022-07-01")
    assert sorted((r.gf_operation_date.day, r.gf_detail_loan_amount, r.copies_added) for r in gained.collect()) == [(d, d, 1) for d in range(1, 6)]
    assert sorted((r.gf_operation_date.day, r.gf_detail_loan_amount) for r in jobs.read_ledger(spark, out).collect()) == [(d, d) for d in range(1, 6)]


def test_refresh_keeps_the_cutoff_of_an_earlier_daily_run(spark, scratch):
    out, source = f"{scratch}/ledger", f"{scratch}/source"
    # Made-up receipt that arrives two days after the last run, and is already in the ledger.
    late = receipt_row("A1", movement_capital_amount=Decimal(4), movement_sequence_id="2022-06-17-01.01.01.000001")
    for name, rows in {"receipts": [late], "movements": [], "accounts": [], "catalog_values": []}.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    jobs.ledger_daily_write(spark, source, "2022-06-15", cutoff_date="2022-06-20", output_folder=out)
    assert jobs.ledger_late_refresh(spark, source, out).count() == 0
    assert [str(r.gf_cutoff_date) for r in jobs.read_ledger(spark, out).collect()] == ["2022-06-20"]


def test_shared_copies_hide_names_and_still_join(spark, scratch):
    source = data_folder("sf0.001")
    for run in ("a", "b"):
        shareable_inputs(spark, source, secret="made up for the test", output_folder=f"{scratch}/{run}")
    shareable_inputs(spark, source, output_folder=f"{scratch}/c")
    a, b, c = (read_table(spark, f"{scratch}/{run}", "receipts") for run in "abc")
    plain = read_table(spark, source, "receipts")
    key = ["contract_entity_branch_id", "associated_contract_account_id"]
    assert a.exceptAll(b).count() == 0 and a.count() == plain.count() and a.select(*key).intersect(c.select(*key)).count() == 0
    assert a.drop(*key, "user_audit_id").exceptAll(plain.drop(*key, "user_audit_id")).count() == 0
    assert a.select(*key).distinct().count() == plain.select(*key).distinct().count()
    assert a.select(*key).intersect(plain.select(*key)).count() == 0

    def matches(folder):
        return read_table(spark, folder, "receipts").join(read_table(spark, folder, "accounts").toDF(*key, "currency", "day"), key).count()

    assert matches(f"{scratch}/a") == matches(source) > 0
