"""Storing the ledger as Parquet: one date's partition, a resumable backfill, an audit of what is stored, legacy files.

The ledger folder holds one ``gf_operation_date=YYYY-MM-DD`` partition per
business date, written in the legacy Parquet layout with dates rebased to the
legacy hybrid calendar. Inputs are read with declared schemas and dates taken
as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import LedgerConfig, as_date
from loanbook.functions.audit import arrival_day
from loanbook.operators.currency import GATHERED_JOIN_SETTINGS
from loanbook.operators.gains import gained_lines
from loanbook.plans.ledger.booking import ledger_totals_all_dates, loan_ledger_all_dates, loan_ledger_day
from loanbook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from loanbook.session import session_settings, stored, work_folder
from loanbook.sources.cutoff import read_if_written, with_kept_cutoff
from loanbook.sources.parquet import LedgerInputs, read_table
from loanbook.sources.sinks import legacy_parquet_session, write_date_partition, write_legacy_parquet

PARTITION = "gf_operation_date"
DONE_FOLDER = "_completed_dates"
CUTOFF_FOLDER = "_cutoff_date"

#: Dates that a task writes side by side, a month's; a task with more sorts its lines by date first, on disk if many.
OPEN_DATES = 31
BY_DATE_SETTINGS = GATHERED_JOIN_SETTINGS | {
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DATES + 1)  # sorting begins when this is reached
}


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """A ledger folder read back with the ledger's declared schema and column order."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(root).select(*LEDGER_COLUMNS)


def ledger_daily_write(
    spark: SparkSession,
    folder: str,
    business_date="2022-06-15",
    cutoff_date=None,
    output_folder: str | None = None,
) -> DataFrame:
    """Book one business date and store it as that date's partition, replacing an earlier run.

    Only the date's own partition folder is overwritten, so every other date is
    left untouched; rerunning after a stop part way through rewrites the date
    whole. Returns the stored partition read back.
    """
    out = (output_folder or work_folder(spark, "ledger")).rstrip("/")
    cfg = LedgerConfig(business_date=business_date, cutoff_date=cutoff_date)
    ledger = loan_ledger_day(LedgerInputs.read(spark, folder), cfg)
    write_date_partition(ledger, out, PARTITION, cfg.day)
    return read_ledger(spark, out).where(F.col(PARTITION) == F.lit(cfg.day))


def business_dates(inputs: LedgerInputs) -> list[dt.date]:
    """Every transaction date found in receipts or movements (one value per calendar day)."""
    dates = (
        inputs.receipts.select("transaction_date")
        .unionByName(inputs.movements.select("transaction_date"))
        .distinct()
        .collect()
    )
    return sorted(row.transaction_date for row in dates if row.transaction_date is not None)


def completed_dates(spark: SparkSession, root: str) -> set[dt.date]:
    done = read_if_written(spark, f"{root}/{DONE_FOLDER}", "business_date date")
    return {row.business_date for row in done.distinct().collect()}


def _write_empty_partitions(spark: SparkSession, root: str, days: set[dt.date]) -> None:
    for day in sorted(days):
        write_date_partition(spark.createDataFrame([], LEDGER_SCHEMA), root, PARTITION, day)


def replace_partitions(ledger: DataFrame, root: str) -> None:
    """Replace the partitions of the dates in ``ledger``; those of other dates are not touched.

    ``ledger`` is booked ``by_date``, so each date gets a few full files rather than one per upstream task.
    """
    spark = ledger.sparkSession
    with legacy_parquet_session(spark), session_settings(spark, BY_DATE_SETTINGS):
        (
            ledger.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(root)
        )


def ledger_backfill(
    spark: SparkSession,
    folder: str,
    cutoff_date=None,
    output_folder: str | None = None,
    dates_per_job: int = 31,
) -> DataFrame:
    """Book and store every business date of the inputs, resuming where a stopped run left off.

    Dates are booked a batch at a time, each batch as one job over all of its
    dates (each date against its own snapshot). A batch replaces exactly the
    partitions of its dates (dynamic partition overwrite) and then records the
    dates in ``_completed_dates``; a rerun skips recorded dates and rewrites any
    date whose batch stopped before being recorded, so no date is lost or
    stored twice. A date that books no line gets an empty partition, which also
    replaces lines of an earlier run. The first run fixes the cutoff date for the
    whole folder. Returns the whole ledger folder read back.
    """
    out = (output_folder or work_folder(spark, "ledger_backfill")).rstrip("/")
    inputs = LedgerInputs.read(spark, folder)
    cfg = with_kept_cutoff(spark, f"{out}/{CUTOFF_FOLDER}", LedgerConfig(cutoff_date=cutoff_date))
    completed = completed_dates(spark, out)
    pending = [d for d in business_dates(inputs) if d not in completed]
    for batch in (pending[i:i + dates_per_job] for i in range(0, len(pending), dates_per_job)):
        ledger = loan_ledger_all_dates(inputs, cfg, dates=batch, by_date=True)
        _write_empty_partitions(spark, out, set(ledger_dates(spark, out, batch)))
        replace_partitions(ledger, out)
        _write_empty_partitions(spark, out, set(batch) - set(ledger_dates(spark, out, batch)))
        done = spark.createDataFrame([(d,) for d in batch], T.StructType([T.StructField("business_date", T.DateType())]))
        done.coalesce(1).write.mode("append").parquet(f"{out}/{DONE_FOLDER}")
    try:
        return read_ledger(spark, out)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def ledger_late_refresh(
    spark: SparkSession, folder: str, ledger_folder: str, last_run="2022-06-15", cutoff_date=None
) -> DataFrame:
    """Book again every date with rows that arrived after ``last_run``, and list the lines the ledger gained.

    Only those dates' partitions are replaced, each whole, so a rerun after a stop neither loses nor repeats lines
    and a rerun without new rows gains none. Returns each distinct line that has more copies than before, with
    ``copies_added``; all it is read from is written before the ledger folder changes. A date that was stored before keeps the cutoff
    date of its lines, whichever run they are from; the others take the folder's own, or else the latest one found.
    """
    inputs = LedgerInputs.read(spark, folder)
    stored_lines = read_if_written(spark, ledger_folder, LEDGER_SCHEMA)
    cutoffs = stored_lines.groupBy(PARTITION).agg(F.max("gf_cutoff_date").alias("kept_cutoff"))
    begun = read_if_written(spark, f"{ledger_folder}/{CUTOFF_FOLDER}", "cutoff_date date").first()
    if begun is None and cutoff_date is None:
        cutoff_date = cutoffs.agg(F.max("kept_cutoff")).first()[0]
    cfg = with_kept_cutoff(spark, f"{ledger_folder}/{CUTOFF_FOLDER}", LedgerConfig(cutoff_date=cutoff_date))
    late = arrival_day() > F.lit(as_date(last_run))
    days = business_dates(LedgerInputs(inputs.receipts.where(late), inputs.movements.where(late)))
    booked = loan_ledger_all_dates(inputs, cfg, dates=days, by_date=True)
    booked = booked.join(F.broadcast(cutoffs), PARTITION, "left")  # a row per calendar day
    booked = booked.withColumn("gf_cutoff_date", F.coalesce("kept_cutoff", "gf_cutoff_date"))
    batches = [days[i:i + OPEN_DATES] for i in range(0, len(days), OPEN_DATES)]
    with session_settings(spark, BY_DATE_SETTINGS):
        fresh = stored(booked.select(*LEDGER_COLUMNS), "refreshed_ledger", by=(PARTITION,) if len(batches) > 1 else ())
    before = stored_lines.where(F.col(PARTITION).isin(days))
    gained = gained_lines(fresh, before, ledger_dates(spark, ledger_folder, days))
    for batch in batches:
        replace_partitions(fresh.where(F.col(PARTITION).isin(batch)), ledger_folder)
    return gained


def ledger_partition_audit(spark: SparkSession, folder: str, ledger_folder: str) -> DataFrame:
    """Compare each stored date of a ledger folder with a fresh booking of the inputs by line count and amount.

    ``status`` is ``match``, ``differs`` (a partial or outdated partition), ``missing`` (lines only in the fresh
    booking) or ``extra`` (lines only in the folder). The fresh side is summed before its currency joins and never
    written; the folder is only read.
    """
    kept = read_if_written(spark, ledger_folder, LEDGER_SCHEMA).groupBy(PARTITION).agg(
        F.count(F.lit(1)).alias("stored_line_count"), F.sum("gf_detail_loan_amount").alias("stored_amount")
    )
    totals = ledger_totals_all_dates(LedgerInputs.read(spark, folder), LedgerConfig())
    fresh = totals.where(F.col(PARTITION).isNotNull()).groupBy(PARTITION).agg(
        F.sum("line_count").alias("fresh_line_count"), F.sum("total_amount").cast("decimal(31,2)").alias("fresh_amount")
    )
    same = (F.col("stored_line_count") == F.col("fresh_line_count")) & F.col("stored_amount").eqNullSafe(F.col("fresh_amount"))
    status = (
        F.when(F.col("stored_line_count").isNull(), "missing").when(F.col("fresh_line_count").isNull(), "extra")
        .when(same, "match").otherwise("differs")
    )
    return kept.join(fresh, PARTITION, "full").select(
        PARTITION,
        F.coalesce("stored_line_count", F.lit(0)).alias("stored_line_count"),
        F.coalesce("fresh_line_count", F.lit(0)).alias("fresh_line_count"),
        "stored_amount",
        "fresh_amount",
        status.alias("status"),
    )


def parquet_legacy_write(
    spark: SparkSession,
    folder: str,
    business_date="2022-06-15",
    cutoff_date=None,
    output_folder: str | None = None,
) -> DataFrame:
    """Write one date's ledger in the legacy Parquet layout and calendar; return it read back."""
    out = (output_folder or work_folder(spark, "ledger_legacy")).rstrip("/")
    cfg = LedgerConfig(business_date=business_date, cutoff_date=cutoff_date)
    write_legacy_parquet(loan_ledger_day(LedgerInputs.read(spark, folder), cfg), out)
    return spark.read.schema(LEDGER_SCHEMA).parquet(out)


def parquet_corrected_read(spark: SparkSession, folder: str) -> DataFrame:
    """The whole receipts table with dates taken as stored (no calendar rebasing)."""
    return read_table(spark, folder, "receipts", rebase_mode="CORRECTED")


def ledger_dates(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> list[dt.date]:
    """Dates with lines in a ledger folder, none if there is no folder yet; of ``days`` only, if given, which reads no other."""
    lines = read_if_written(spark, root, LEDGER_SCHEMA)
    lines = lines if days is None else lines.where(F.col(PARTITION).isin(days))
    return sorted({as_date(r[0]) for r in lines.select(PARTITION).distinct().collect()})
