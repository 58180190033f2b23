"""Streaming jobs: the ledger and its totals kept current as input files arrive.

Every job reads its table as a file stream with a declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes either to a file
sink whose commits are tied to that checkpoint or, from ``foreachBatch``, to a
folder per micro-batch that a replayed batch replaces; so a stop and restart
neither loses nor repeats rows. Late rows are booked like any other: no watermark drops them.
Each job function runs the stream over everything available and returns the
sink's contents; ``output_folder`` and ``checkpoint_folder`` default to new
folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig
from loanbook.functions import normalize_currency
from loanbook.operators.components import component_lines
from loanbook.operators.conform import conform_ledger
from loanbook.operators.currency import CURRENCY
from loanbook.operators.reporting import TOTAL
from loanbook.plans.ledger.booking import book_receipts, labelled_movements
from loanbook.schema import INPUT_SCHEMAS, LEDGER_COLUMNS, LEDGER_SCHEMA
from loanbook.session import work_folder
from loanbook.sources.cutoff import with_kept_cutoff
from loanbook.sources.parquet import read_table
from loanbook.streaming.sources import ANY_AGE, read_stream, run_to_end


def _folders(spark, job, output_folder, checkpoint_folder):
    base = work_folder(spark, job)
    return (output_folder or f"{base}/output").rstrip("/"), (checkpoint_folder or f"{base}/checkpoint").rstrip("/")


STAGED_MOVEMENTS_SCHEMA = (
    "g_movement_id string, g_detail_loan_type string, concept_id string, contract_entity_branch_id string, "
    "associated_contract_account_id string, gf_detail_loan_amount decimal(17,2), gf_operation_date date, "
    "movement_sequence_id string, gf_audit_operuser_id string, _currencies array<struct<c:string>>, batch bigint"
)


def stage_labelled_movements(batch: DataFrame, catalog: DataFrame, accounts: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Label one micro-batch of movements and attach the currencies of each row's own account-day.

    Only the snapshots of the batch's dates are read (a handful of values,
    fetched from the batch). ``_currencies`` lists the normalized currency of
    every matching snapshot row (each in a one-field struct, so nulls are
    kept), or is null when the account has none that day.
    """
    days = [r[0] for r in batch.select("transaction_date").distinct().collect() if r[0] is not None]
    snapshots = accounts.where(F.col("information_date").isin(days))
    per_account_day = snapshots.groupBy(
        F.col("concatenated_entity_branch_id").alias("_b"),
        F.col("account_id").alias("_a"),
        F.col("information_date").alias("_d"),
    ).agg(F.collect_list(F.struct(normalize_currency("currency_id").alias("c"))).alias("_currencies"))
    labelled = labelled_movements(batch, catalog, cfg)
    match = (
        (labelled["contract_entity_branch_id"] == per_account_day["_b"])
        & (labelled["associated_contract_account_id"] == per_account_day["_a"])
        & (labelled["gf_operation_date"] == per_account_day["_d"])
    )
    return labelled.join(per_account_day, match, "left").drop("_b", "_a", "_d")


def movement_ledger_from_staged(staged: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Streaming movement ledger over staged rows, with exact per-id currency sets.

    The batch rule, each labelled row once per distinct currency found for any
    labelled row with its (date, id), becomes two stateful streaming steps:

    * a streaming distinct of (date, id, currency), which emits each currency
      of an id once, when first seen;
    * a stream-stream inner join of the rows with those currencies on
      (date, id), which pairs a new row with every currency already seen and a
      newly seen currency with every row already seen, so rows sharing an id
      that arrive in different micro-batches still meet.

    Rows with a null id cannot join and pass through once with a null currency.
    No watermark is set: late rows are never dropped, and the state lives in
    the checkpoint.
    """
    keyed = staged.where(F.col("g_movement_id").isNotNull())
    # Each currency sits in a one-field struct, so a null currency stays in the list.
    unmatched = F.array(F.struct(F.lit(None).cast("string").alias("c")))
    found = F.explode(F.coalesce(F.col("_currencies"), unmatched))
    currencies = (
        keyed.select(
            F.col("gf_operation_date").alias("_c_date"), F.col("g_movement_id").alias("_c_id"), found.alias("_found")
        )
        .select("_c_date", "_c_id", F.col("_found.c").alias(CURRENCY))
        .dropDuplicates(["_c_date", "_c_id", CURRENCY])
    )
    joined = keyed.drop("_currencies").join(
        currencies,
        (keyed["gf_operation_date"] == currencies["_c_date"]) & (keyed["g_movement_id"] == currencies["_c_id"]),
        "inner",
    ).drop("_c_date", "_c_id")
    unkeyed = staged.where(F.col("g_movement_id").isNull()).drop("_currencies").withColumn(
        CURRENCY, F.lit(None).cast("string")
    )
    return conform_ledger(
        joined.unionByName(unkeyed), user_column="gf_audit_operuser_id", cutoff=cfg.cutoff,
        stamp_pattern=cfg.stamp_pattern,
    )


def _ledger_sink(spark, stream, output, checkpoint) -> DataFrame:
    writer = stream.select(*LEDGER_COLUMNS).writeStream.format("parquet").option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    run_to_end(writer, output)
    return spark.read.schema(LEDGER_SCHEMA).parquet(output)


def ledger_stream_receipts(spark: SparkSession, folder: str, cutoff_date=None, output_folder: str | None = None,
                           checkpoint_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the receipt ledger of every date current from streamed receipts.

    Each micro-batch is booked as a batch job against only the snapshots of
    the dates it carries (a handful of values, fetched from the batch), so the
    account table is read with a pushed-down date filter instead of whole on
    every trigger. A batch writes its lines to ``batch=<id>`` under the output
    folder; a batch replayed after a restart replaces its own folder, so no
    line is stored twice.
    """
    output, checkpoint = _folders(spark, "ledger_stream_receipts", output_folder, checkpoint_folder)
    cfg = with_kept_cutoff(spark, f"{checkpoint}/cutoff", LedgerConfig(cutoff_date=cutoff_date))
    accounts = read_table(spark, folder, "accounts")

    def book(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("transaction_date").distinct().collect() if r[0] is not None]
        snapshots = accounts.where(F.col("information_date").isin(days))
        lines = book_receipts(batch, snapshots, cfg).select(*LEDGER_COLUMNS)
        # Lines stay where their receipts met the snapshot: moving them again would cost more than all else.
        lines.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    stream = read_stream(spark, folder, "receipts", files_per_batch)
    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(book))
    try:
        return spark.read.parquet(output).select(*LEDGER_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def ledger_stream_movements(spark: SparkSession, folder: str, cutoff_date=None, output_folder: str | None = None,
                            checkpoint_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the movement ledger of every date current from streamed movements.

    Two streaming queries run in turn. The first labels each micro-batch and
    looks its accounts up in the snapshots of the batch's own dates only,
    staging the rows under ``<checkpoint>/staged/batch=<id>`` (a replayed
    batch replaces its own folder before the second query can list it). The
    second reads the staged rows as a stream and keeps the per-id currency
    sets exact across micro-batches (see :func:`movement_ledger_from_staged`),
    writing to a file sink.
    """
    output, checkpoint = _folders(spark, "ledger_stream_movements", output_folder, checkpoint_folder)
    cfg = with_kept_cutoff(spark, f"{checkpoint}/cutoff", LedgerConfig(cutoff_date=cutoff_date))
    catalog = read_table(spark, folder, "catalog_values")
    accounts = read_table(spark, folder, "accounts")
    staged_folder = f"{checkpoint}/staged"

    def stage(batch: DataFrame, batch_id: int) -> None:
        staged = stage_labelled_movements(batch, catalog, accounts, cfg)
        staged.write.mode("overwrite").parquet(f"{staged_folder}/batch={batch_id}")

    movements = read_stream(spark, folder, "movements", files_per_batch)
    run_to_end(movements.writeStream.option("checkpointLocation", f"{checkpoint}/label").foreachBatch(stage))
    try:
        spark.read.parquet(staged_folder).limit(1).count()
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    staged_stream = spark.readStream.schema(STAGED_MOVEMENTS_SCHEMA).option("maxFileAge", ANY_AGE).parquet(staged_folder)
    return _ledger_sink(spark, movement_ledger_from_staged(staged_stream, cfg), output, f"{checkpoint}/book")


def stream_daily_totals(spark: SparkSession, folder: str, output_folder: str | None = None,
                        checkpoint_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running line count and amount per (date, component) of streamed receipts.

    The aggregation state lives in the checkpoint. The result table has one row
    per date and component, so each micro-batch replaces the stored table with
    the complete current totals; replaying a batch after a restart rewrites the
    same table instead of adding to it.
    """
    output, checkpoint = _folders(spark, "stream_daily_totals", output_folder, checkpoint_folder)
    lines = component_lines(read_stream(spark, folder, "receipts", files_per_batch))
    totals = lines.groupBy("gf_operation_date", "g_detail_loan_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gf_detail_loan_amount").cast(TOTAL).alias("total_amount"),
    )

    def store(batch: DataFrame, _batch_id: int) -> None:
        # The few totals are gathered behind a shuffle; otherwise one task would hold the state of all partitions.
        batch.hint("rebalance").write.mode("overwrite").parquet(output)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    run_to_end(writer)
    return spark.read.schema(
        "gf_operation_date date, g_detail_loan_type string, line_count bigint, total_amount decimal(31,2)"
    ).parquet(output)


def stream_receipts_dedup(spark: SparkSession, folder: str, output_folder: str | None = None,
                          checkpoint_folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Pass each distinct streamed receipt row on once, however late its repeats arrive.

    The state keeps a SHA-256 digest of each row seen (32 bytes instead of the
    whole row); rows are compared on every column, nulls equal, text exact.
    """
    output, checkpoint = _folders(spark, "stream_receipts_dedup", output_folder, checkpoint_folder)
    columns = INPUT_SCHEMAS["receipts"].names
    stream = read_stream(spark, folder, "receipts", files_per_batch)
    digest = F.sha2(F.to_json(F.struct(*[F.struct(F.col(c).alias("v")) for c in columns])), 256)
    unique = stream.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    run_to_end(writer, output)
    return spark.read.schema(INPUT_SCHEMAS["receipts"]).parquet(output)
