"""Catalog steps: concept codes, loan-type labels and the movement labelling join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import catalog_label, concept_code, movement_key
from loanbook.schema import LABELLED_MOVEMENT_COLUMNS
from loanbook.sources.parquet import scan_catalog


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """Every catalog row with the concept code derived from its value id."""
    return catalog.select(
        "g_catalog_id", "gf_frequency_type", "gf_catalog_val_id", concept_code().alias("concept_code")
    )


def catalog_labels_clean(catalog: DataFrame) -> DataFrame:
    """Every catalog row with its loan-type label (description without digits)."""
    return catalog.select("g_catalog_id", "gf_frequency_type", "gf_catalog_val_id", catalog_label().alias("label"))


def loan_catalog(catalog: DataFrame, catalog_id: str = "C362", frequency: str = "D") -> DataFrame:
    """The loan catalog as (concept_code, label), one row per catalog entry, copies kept.

    Entries sharing a concept code each label a movement, so none is dropped.
    """
    return scan_catalog(catalog, catalog_id, frequency).select(
        concept_code().alias("concept_code"),
        catalog_label().alias("g_detail_loan_type"),
    )


def distinct_labels(catalog: DataFrame, catalog_id: str = "C362", frequency: str = "D") -> DataFrame:
    """Distinct cleaned descriptions of the loan catalog (a null label once)."""
    return loan_catalog(catalog, catalog_id, frequency).select(
        F.col("g_detail_loan_type").alias("gf_catlg_field_value_es_desc")
    ).distinct()


def label_preview(catalog: DataFrame, limit: int = 55, catalog_id: str = "C362", frequency: str = "D") -> DataFrame:
    """The first ``limit`` distinct labels in code-point order, null first, untruncated."""
    labels = distinct_labels(catalog, catalog_id, frequency)
    return labels.orderBy(F.col("gf_catlg_field_value_es_desc").asc_nulls_first()).limit(limit)


def keyed_movements(movements: DataFrame, prefix: str = "MX", code: str = "54") -> DataFrame:
    """Movements with their id, renamed to ledger columns."""
    return movements.select(
        movement_key(prefix, code).alias("g_movement_id"),
        "concept_id",
        "contract_entity_branch_id",
        "associated_contract_account_id",
        F.col("movement_amount").alias("gf_detail_loan_amount"),
        F.col("transaction_date").alias("gf_operation_date"),
        "movement_sequence_id",
        F.col("user_audit_id").alias("gf_audit_operuser_id"),
    )


def label_movements(
    movements: DataFrame,
    catalog: DataFrame,
    *,
    catalog_id: str = "C362",
    frequency: str = "D",
    prefix: str = "MX",
    code: str = "54",
) -> DataFrame:
    """Pair each movement with every loan-catalog entry of its concept code.

    Exact text match (``' 1'`` never equals ``'01'``, null never matches); each
    pair is a row with the full amount; movements without an entry vanish. The
    catalog is a small taxonomy: the planner broadcasts it because its scan is
    measured below ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
    execution re-checks the filtered size at run time), so the movements are
    never shuffled for this join. A catalog grown past the threshold would be
    joined by shuffling instead, with the same result.
    """
    labels = loan_catalog(catalog, catalog_id, frequency)
    keyed = keyed_movements(movements, prefix, code)
    joined = keyed.join(labels, keyed["concept_id"] == labels["concept_code"], "inner")
    return joined.select(*LABELLED_MOVEMENT_COLUMNS)
