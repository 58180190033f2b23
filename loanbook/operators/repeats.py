"""Receipts and movements that can book the same ledger line more than once.

Equal lines have the same date and movement id. So a line is repeated only if several rows share both, or if a lookup
multiplies a single row: several snapshot rows of a receipt's account, or equal labels for a movement's concept code.
Rows are told apart by a 64-bit hash of date and id, far smaller than the lines. Two ids with one hash
merely let a row through that repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig
from loanbook.functions import audit_timestamp, movement_key, receipt_key
from loanbook.operators.catalog import loan_catalog
from loanbook.session import stored
from loanbook.sources.parquet import LedgerInputs

#: Hashes that are sent whole to every executor: some tens of megabytes. More are joined by shuffling.
SENT_HASHES = 1_000_000


def line_hash(movement_id: Column, cfg: LedgerConfig) -> Column:
    """Equal for rows whose lines can be equal; rows without an id are told apart by audit time and user."""
    stamp = F.when(movement_id.isNull(), audit_timestamp("movement_sequence_id", cfg.stamp_pattern))
    return F.xxhash64("transaction_date", movement_id, stamp, F.when(movement_id.isNull(), F.col("user_audit_id")))


def repeated_keys(keys: DataFrame) -> DataFrame:
    """Keys of more than one row, each with ``more``: 1."""
    return keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").withColumn("more", F.lit(1))


def repeating_inputs(inputs: LedgerInputs, cfg: LedgerConfig) -> LedgerInputs:
    """``inputs`` with only those receipts and movements that can book a line more than once."""
    receipt = line_hash(receipt_key(cfg.key_prefix, cfg.receipt_code), cfg)
    movement = line_hash(movement_key(cfg.key_prefix, cfg.movement_code), cfg)
    snapshots = repeated_keys(inputs.accounts.select(
        F.xxhash64("information_date", "concatenated_entity_branch_id", "account_id").alias("account")
    ))
    labels = repeated_keys(loan_catalog(inputs.catalog, cfg.catalog_id, cfg.frequency))
    account = F.xxhash64("transaction_date", "contract_entity_branch_id", "associated_contract_account_id")
    rows = inputs.receipts.select(receipt.alias("line"), account.alias("account")).join(snapshots, "account", "left").select("line", "more")
    rows = rows.unionByName(
        inputs.movements.select(movement.alias("line"), "concept_id")
        .join(labels.select(F.col("concept_code").alias("concept_id"), "more").distinct(), "concept_id", "left").select("line", "more")
    )
    found = rows.groupBy("line").agg(F.sum(1 + F.coalesce("more", F.lit(0))).alias("n")).where("n > 1").select("line")
    found = stored(found, "repeating_lines")
    if found.limit(SENT_HASHES + 1).count() <= SENT_HASHES:
        found = F.broadcast(found)
    return LedgerInputs(
        inputs.receipts.join(found, receipt == found["line"], "left_semi"),
        inputs.movements.join(found, movement == found["line"], "left_semi"),
        inputs.accounts, inputs.catalog,
    )
