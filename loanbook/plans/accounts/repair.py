"""Receipts and movements with miswritten accounts put right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.references import reference_repairs, with_repairs
from loanbook.session import stored, work_folder
from loanbook.sources.parquet import LedgerInputs, table_path


def account_reference_repair(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Write receipts and movements with repaired branches and accounts; return one row per miswritten reference.

    The copies lie in ``output_folder`` under the inputs' own names, so that a ledger can be booked from them together
    with the account snapshots and the catalog.
    """
    inputs = LedgerInputs.read(spark, folder)
    repairs = stored(reference_repairs(inputs.receipts, inputs.movements, inputs.accounts), "account_repairs")
    out = (output_folder or work_folder(spark, "repaired_inputs")).rstrip("/")
    for name, table in (("receipts", inputs.receipts), ("movements", inputs.movements)):
        with_repairs(table, repairs).write.mode("overwrite").parquet(table_path(out, name))
    return repairs
