"""Account-snapshot jobs over an input folder (whole accounts table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import accounts as ops
from loanbook.sources.parquet import read_table


def account_conflicting_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days whose snapshot rows disagree on the currency."""
    return ops.conflicting_currency(read_table(spark, folder, "accounts"))


def account_currency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history of each account's currency set, one row per run of days."""
    return ops.currency_history(read_table(spark, folder, "accounts"))


def account_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing from an account's snapshots between its first and last appearance."""
    return ops.snapshot_gaps(read_table(spark, folder, "accounts"))


def accounts_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's snapshot span and the currencies of its latest snapshot."""
    return ops.latest_snapshot(read_table(spark, folder, "accounts"))


def receipts_currency_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt's currency from its account's latest snapshot on or before its date."""
    return ops.currency_as_of(read_table(spark, folder, "receipts"), read_table(spark, folder, "accounts"))


def account_payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's payment days, days since its last payment and longest run of days without one."""
    return ops.payment_gaps(read_table(spark, folder, "accounts"), read_table(spark, folder, "receipts"))
