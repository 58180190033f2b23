"""Reading the ledger's inputs.

Every input is read with its declared schema (no footer inference), and dates
are taken as stored (``CORRECTED``: proleptic calendar, no rebasing). The scan
helpers take a DataFrame, so the same filter serves a batch read, a stream or a
test frame; Catalyst pushes their predicates into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import as_date
from loanbook.schema import (
    CATALOG_SCHEMA,
    INPUT_SCHEMAS,
    MOVEMENTS_SCHEMA,
    RECEIPTS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str, *, rebase_mode: str = "CORRECTED") -> DataFrame:
    """Read input ``name`` (receipts, movements, accounts, catalog_values) stored at ``path``."""
    return (
        spark.read.schema(INPUT_SCHEMAS[name])
        .option("datetimeRebaseMode", rebase_mode)
        .option("int96RebaseMode", rebase_mode)
        .parquet(path)
    )


def read_table(spark: SparkSession, folder: str, name: str, *, rebase_mode: str = "CORRECTED") -> DataFrame:
    """Read input ``name`` from ``<folder>/<name>.parquet``."""
    return read_path(spark, table_path(folder, name), name, rebase_mode=rebase_mode)


def stream_path(folder: str, name: str) -> str:
    """Path for reading an input as a stream.

    The ``{,}`` suffix is a glob matching exactly the table path; Spark's file
    stream source then accepts a single-file table as well as a directory.
    """
    return table_path(folder, name) + "{,}"


class LedgerInputs:
    """The four inputs of a ledger run, as DataFrames.

    Frames given directly are used as they are; frames from :meth:`read` or
    :meth:`from_paths` are read when first used, so a job touching two tables
    never lists or opens the other two.
    """

    NAMES = ("receipts", "movements", "accounts", "catalog")

    def __init__(self, receipts: DataFrame | None = None, movements: DataFrame | None = None,
                 accounts: DataFrame | None = None, catalog: DataFrame | None = None,
                 *, loaders: dict[str, Callable[[], DataFrame]] | None = None):
        self._frames = {"receipts": receipts, "movements": movements, "accounts": accounts, "catalog": catalog}
        self._loaders = loaders or {}

    def _frame(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            if name not in self._loaders:
                raise ValueError(f"no {name} input given")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    @property
    def receipts(self) -> DataFrame:
        return self._frame("receipts")

    @property
    def movements(self) -> DataFrame:
        return self._frame("movements")

    @property
    def accounts(self) -> DataFrame:
        return self._frame("accounts")

    @property
    def catalog(self) -> DataFrame:
        return self._frame("catalog")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LedgerInputs":
        """The four inputs stored side by side as ``<folder>/<table>.parquet``."""
        tables = {"receipts": "receipts", "movements": "movements", "accounts": "accounts",
                  "catalog": "catalog_values"}
        return cls(loaders={
            key: (lambda table=table: read_table(spark, folder, table)) for key, table in tables.items()
        })

    @classmethod
    def from_paths(cls, spark: SparkSession, *, receipts: str, movements: str, accounts: str,
                   catalog: str) -> "LedgerInputs":
        """The four inputs from wherever each is stored (files or folders, date-partitioned or not)."""
        paths = {"receipts": (receipts, "receipts"), "movements": (movements, "movements"),
                 "accounts": (accounts, "accounts"), "catalog": (catalog, "catalog_values")}
        return cls(loaders={
            key: (lambda path=path, table=table: read_path(spark, path, table))
            for key, (path, table) in paths.items()
        })


def _on_day(column: str, day: str | dt.date):
    return F.col(column) == F.lit(as_date(day))


def scan_receipts(receipts: DataFrame, business_date: str | dt.date) -> DataFrame:
    """Receipts booked on the business date, all 20 columns, repeats kept."""
    return receipts.where(_on_day("transaction_date", business_date)).select(*RECEIPTS_SCHEMA.names)


def scan_movements(movements: DataFrame, business_date: str | dt.date) -> DataFrame:
    """Account movements booked on the business date, all 8 columns, repeats kept."""
    return movements.where(_on_day("transaction_date", business_date)).select(*MOVEMENTS_SCHEMA.names)


def scan_accounts(accounts: DataFrame, business_date: str | dt.date) -> DataFrame:
    """The account-master snapshot of exactly the business date; no earlier fallback."""
    return accounts.where(_on_day("information_date", business_date)).select(
        "concatenated_entity_branch_id", "account_id", "currency_id"
    )


def scan_catalog(catalog: DataFrame, catalog_id: str = "C362", frequency: str = "D") -> DataFrame:
    """Catalog entries of one catalog and frequency, compared as exact text."""
    return catalog.where(
        (F.col("g_catalog_id") == F.lit(catalog_id)) & (F.col("gf_frequency_type") == F.lit(frequency))
    ).select(*CATALOG_SCHEMA.names)


__all__ = [
    "LedgerInputs",
    "read_path",
    "read_table",
    "scan_accounts",
    "scan_catalog",
    "scan_movements",
    "scan_receipts",
    "stream_path",
    "table_path",
]
