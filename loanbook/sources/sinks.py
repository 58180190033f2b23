"""Writing the ledger as Parquet.

The ledger is written in Parquet's legacy layout with dates rebased to the
legacy hybrid calendar, for readers that predate the proleptic calendar. Spark
only honours both choices as session settings (per-write options are ignored),
so :func:`legacy_parquet_session` sets them around one write and restores them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.config import as_date
from loanbook.session import session_settings

LEGACY_WRITE_SETTINGS = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY",
}


def legacy_parquet_session(spark: SparkSession):
    """The legacy layout and calendar for all that is written inside the block."""
    return session_settings(spark, LEGACY_WRITE_SETTINGS)


def write_legacy_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` in the legacy Parquet layout and calendar.

    A ``rebalance`` before the write lets adaptive execution cut the rows into
    evenly sized tasks (and so files of a sensible size), however the upstream
    plan happened to be partitioned.
    """
    with legacy_parquet_session(df.sparkSession):
        df.hint("rebalance").write.mode(mode).parquet(path)


def partition_path(root: str, column: str, day: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{column}={as_date(day).isoformat()}"


def write_date_partition(df: DataFrame, root: str, column: str, day: str | dt.date) -> str:
    """Replace the ``column=day`` partition of the folder ``root`` with ``df``'s rows.

    Only that partition's folder is overwritten; every other date stays as it
    was. An empty ``df`` still leaves a readable, empty partition, so a rerun
    that finds no rows also removes the rows of an earlier run. A stop part way
    through leaves at most this partition incomplete, and the next run of the
    same date replaces it whole.
    """
    path = partition_path(root, column, day)
    write_legacy_parquet(df.drop(column), path, mode="overwrite")
    return path
