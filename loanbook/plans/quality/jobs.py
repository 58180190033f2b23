"""Data-quality jobs over an input folder (whole tables, repeats kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig
from loanbook.operators import collisions, quality, repeats
from loanbook.plans.ledger.booking import loan_ledger_all_dates
from loanbook.session import work_folder
from loanbook.sources.parquet import LedgerInputs, read_table


def receipts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct receipt row once, with how many copies were delivered."""
    return quality.count_copies(read_table(spark, folder, "receipts"))


def movements_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct movement row once, with how many copies were delivered."""
    return quality.count_copies(read_table(spark, folder, "movements"))


def ledger_duplicate_lines(spark: SparkSession, folder: str, cutoff_date=None) -> DataFrame:
    """Ledger lines of all dates that occur more than once, with their number of copies.

    Only receipts and movements that can repeat a line are booked: all others need not be moved to be compared.
    """
    cfg = LedgerConfig(cutoff_date=cutoff_date)
    inputs = repeats.repeating_inputs(LedgerInputs.read(spark, folder), cfg)
    return quality.repeated(loan_ledger_all_dates(inputs, cfg))


def unmatched_receipt_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt keys missing from their day's account snapshot, so booked without currency."""
    return quality.unmatched_receipt_accounts(read_table(spark, folder, "receipts"), read_table(spark, folder, "accounts"))


def unmatched_movement_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Movements dropped from the ledger because no loan-catalog entry has their concept code."""
    return quality.unmatched_movement_concepts(
        read_table(spark, folder, "movements"), read_table(spark, folder, "catalog_values")
    )


def catalog_prefix_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Concept codes shared by several loan-catalog entries (each multiplies its movements)."""
    return quality.catalog_prefix_conflicts(read_table(spark, folder, "catalog_values"))


def audit_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Audit stamps that cannot be read, per table, date and stamp text."""
    return quality.audit_parse_failures(read_table(spark, folder, "receipts"), read_table(spark, folder, "movements"))


def late_receipts(spark: SparkSession, folder: str, min_lag_days: int = 1) -> DataFrame:
    """Receipts stamped at least ``min_lag_days`` days after their transaction date."""
    return quality.late_rows(read_table(spark, folder, "receipts"), min_lag_days)


def late_movements(spark: SparkSession, folder: str, min_lag_days: int = 1) -> DataFrame:
    """Movements stamped at least ``min_lag_days`` days after their transaction date."""
    return quality.late_rows(read_table(spark, folder, "movements"), min_lag_days)


def settlement_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their transaction date receipts settle, per business date."""
    return quality.settlement_lag_profile(read_table(spark, folder, "receipts"))


def receipt_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per receipt id and date: amounts carried, amounts booked and the difference."""
    return quality.reconcile_receipts(read_table(spark, folder, "receipts"))


def ledger_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Movement ids produced by more than one account."""
    return quality.id_collisions(read_table(spark, folder, "receipts"), read_table(spark, folder, "movements"))


def id_collision_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked, directly or through others, by shared receipt ids."""
    return collisions.collision_groups(read_table(spark, folder, "receipts"))


QUARANTINE_COLUMNS = [
    "source",
    "transaction_date",
    "contract_entity_branch_id",
    "associated_contract_account_id",
    "movement_sequence_id",
    "reasons",
]


def inputs_quarantine(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Split receipts and movements into clean rows and quarantined rows with their reasons.

    Each table is written once to ``output_folder/<table>``, partitioned by
    ``status`` (``clean`` or ``quarantined``): the ledger can read the clean
    partition directly, and the quarantined one keeps every set-aside row with
    its ``reasons``. The folder must not exist yet; nothing is overwritten.
    Returns the quarantined rows of both tables.
    """
    out = (output_folder or work_folder(spark, "inputs_quarantine")).rstrip("/")
    receipts = quality.quarantine_status(quality.flag_receipts(read_table(spark, folder, "receipts")))
    movements = quality.quarantine_status(
        quality.flag_movements(read_table(spark, folder, "movements"), read_table(spark, folder, "catalog_values"))
    )
    receipts.write.partitionBy("status").parquet(f"{out}/receipts")
    movements.write.partitionBy("status").parquet(f"{out}/movements")
    parts = []
    for table, rows in (("receipts", receipts), ("movements", movements)):
        written = spark.read.schema(rows.schema).parquet(f"{out}/{table}")
        parts.append(
            written.where(F.col("status") == "quarantined").withColumn("source", F.lit(table)).select(*QUARANTINE_COLUMNS)
        )
    return parts[0].unionByName(parts[1])
