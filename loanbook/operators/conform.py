"""Shaping rows into the 14-column ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import audit_timestamp, cutoff_date
from loanbook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, PLACEHOLDER_COLUMNS


def add_placeholders(df: DataFrame, names: tuple[str, ...] = PLACEHOLDER_COLUMNS) -> DataFrame:
    """Add the ledger columns the sources never fill, as typed string nulls."""
    return df.withColumns({name: F.lit(None).cast(T.StringType()) for name in names})


def rename_to_ledger(movements: DataFrame) -> DataFrame:
    """Movement columns under their ledger names; join keys pass through unchanged."""
    return movements.select(
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "gl_account_date",
        "movement_sequence_id",
        "concept_id",
        F.col("transaction_date").alias("gf_operation_date"),
        F.col("user_audit_id").alias("gf_audit_operuser_id"),
        F.col("movement_amount").alias("gf_detail_loan_amount"),
    )


def conform_ledger(
    df: DataFrame,
    *,
    user_column: str,
    cutoff: dt.date | None = None,
    stamp_pattern: str = "yyyy-MM-dd-HH.mm.ss.SSSSSS",
) -> DataFrame:
    """Project booked lines onto the ledger's 14 columns, in order and with their types.

    ``df`` carries the id, label, amount, currency, operation date, the audit
    sequence text and the operator column ``user_column``. The audit stamp is
    parsed once and fills the three audit timestamps; a ``_audit_ts`` column
    already parsed upstream is used as it is.
    """
    stamped = df if "_audit_ts" in df.columns else df.withColumn(
        "_audit_ts", audit_timestamp("movement_sequence_id", stamp_pattern)
    )
    values = {
        "g_movement_id": F.col("g_movement_id"),
        "g_detail_loan_type": F.col("g_detail_loan_type"),
        "gf_detail_loan_amount": F.col("gf_detail_loan_amount"),
        "g_detail_loan_currency_id": F.col("g_detail_loan_currency_id"),
        "gf_operation_date": F.col("gf_operation_date"),
        "gf_opern_audit_insert_date": F.col("_audit_ts"),
        "gf_operational_audit_date": F.col("_audit_ts"),
        "gf_audit_operuser_id": F.col(user_column),
        "gf_audit_date": F.col("_audit_ts"),
        "gf_cutoff_date": cutoff_date(cutoff),
    }
    # The ledger schema decides the order and type of every column; the
    # placeholders, absent from ``values``, become typed nulls.
    return stamped.select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    )


__all__ = ["LEDGER_COLUMNS", "add_placeholders", "conform_ledger", "rename_to_ledger"]
