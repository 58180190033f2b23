"""Data-quality steps: repeated deliveries, unreadable stamps, unmatched keys, reconciliation.

Each check is one aggregation or one anti/left join whose small side is the
catalog (broadcast after a size check) or an already-aggregated key set, so no
check sends a busy account's raw rows to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import RECEIPT_COMPONENTS
from loanbook.functions import audit_timestamp, movement_key, receipt_key
from loanbook.operators.catalog import loan_catalog
from loanbook.operators.components import component_sum
from loanbook.schema import RECEIPT_AMOUNT_COLUMNS

RECONCILE = T.DecimalType(38, 2)


def count_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal), with ``copies``: how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated(df: DataFrame, min_copies: int = 2) -> DataFrame:
    return count_copies(df).where(F.col("copies") >= min_copies)


def unmatched_receipt_accounts(receipts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Receipt (date, branch, account) groups missing from the same day's snapshot.

    Receipts are first counted per key, so the anti join sees one row per
    account and day however busy the account is.
    """
    keys = receipts.groupBy("transaction_date", "contract_entity_branch_id", "associated_contract_account_id").agg(
        F.count(F.lit(1)).alias("receipt_rows")
    )
    snapshot = accounts.select(
        F.col("information_date").alias("_d"),
        F.col("concatenated_entity_branch_id").alias("_b"),
        F.col("account_id").alias("_a"),
    ).distinct()
    match = (
        (keys["transaction_date"] == snapshot["_d"])
        & (keys["contract_entity_branch_id"] == snapshot["_b"])
        & (keys["associated_contract_account_id"] == snapshot["_a"])
    )
    return keys.join(snapshot, match, "left_anti")


def concept_codes(catalog: DataFrame, catalog_id: str, frequency: str) -> DataFrame:
    """Distinct concept codes of the loan catalog (a small taxonomy the planner broadcasts)."""
    return loan_catalog(catalog, catalog_id, frequency).select("concept_code").distinct()


def with_known_concept(movements: DataFrame, catalog: DataFrame, catalog_id: str = "C362",
                       frequency: str = "D") -> DataFrame:
    """Movements with ``_known_concept``: whether their concept code has a loan-catalog entry."""
    codes = concept_codes(catalog, catalog_id, frequency).withColumn("_known", F.lit(True))
    joined = movements.join(codes, movements["concept_id"] == codes["concept_code"], "left")
    return joined.withColumn("_known_concept", F.coalesce("_known", F.lit(False))).drop("concept_code", "_known")


def unmatched_movement_concepts(movements: DataFrame, catalog: DataFrame, **kwargs) -> DataFrame:
    flagged = with_known_concept(movements, catalog, **kwargs)
    return (
        flagged.where(~F.col("_known_concept"))
        .groupBy("transaction_date", "concept_id")
        .agg(F.count(F.lit(1)).alias("movement_rows"), F.sum("movement_amount").alias("total_amount"))
    )


def catalog_prefix_conflicts(catalog: DataFrame, catalog_id: str = "C362", frequency: str = "D") -> DataFrame:
    """Concept codes shared by two or more loan-catalog entries, with their distinct labels."""
    return (
        loan_catalog(catalog, catalog_id, frequency)
        .groupBy("concept_code")
        .agg(
            F.count(F.lit(1)).alias("catalog_rows"),
            F.array_sort(F.collect_set("g_detail_loan_type")).alias("labels"),
        )
        .where(F.col("catalog_rows") >= 2)
    )


def audit_parse_failures(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    stamped = receipts.select(F.lit("receipts").alias("source"), "transaction_date", "movement_sequence_id").unionByName(
        movements.select(F.lit("movements").alias("source"), "transaction_date", "movement_sequence_id")
    )
    return (
        stamped.where(audit_timestamp("movement_sequence_id").isNull())
        .groupBy("source", "transaction_date", "movement_sequence_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def late_rows(table: DataFrame, min_lag_days: int = 1) -> DataFrame:
    """Rows stamped ``min_lag_days`` or more calendar days after their transaction date."""
    stamped = table.select(
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "transaction_date",
        "movement_sequence_id",
        audit_timestamp("movement_sequence_id").alias("audit_ts"),
    )
    lag = F.datediff(F.to_date("audit_ts"), F.col("transaction_date")).cast("int")
    return stamped.where(F.col("audit_ts").isNotNull()).withColumn("lag_days", lag).where(
        F.col("lag_days") >= min_lag_days
    )


def settlement_lag_profile(receipts: DataFrame) -> DataFrame:
    """Receipts per transaction date by days from transaction to settlement (null when unsettled)."""
    lag = F.datediff("settlement_date", "transaction_date")
    return receipts.groupBy("transaction_date", lag.alias("settlement_lag_days")).agg(
        F.count(F.lit(1)).alias("receipt_rows"),
        F.sum("movement_capital_amount").alias("capital_total"),
    )


def reconcile_receipts(receipts: DataFrame) -> DataFrame:
    """Per (date, receipt id): what the receipts carry against what the ledger books from them."""
    carried = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in RECEIPT_AMOUNT_COLUMNS])
    booked_parts = []
    for label, _ in RECEIPT_COMPONENTS:
        amount = component_sum(label)
        booked_parts.append(F.when(amount > 0, amount).otherwise(F.lit(0)))
    booked = reduce(lambda a, b: a + b, booked_parts)
    rows = receipts.select(
        "transaction_date",
        receipt_key().alias("g_movement_id"),
        carried.cast(RECONCILE).alias("_carried"),
        booked.cast(RECONCILE).alias("_booked"),
    )
    grouped = rows.groupBy("transaction_date", "g_movement_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum("_carried").cast(RECONCILE).alias("source_total"),
        F.sum("_booked").cast(RECONCILE).alias("booked_total"),
    )
    return grouped.withColumn("unbooked", (F.col("source_total") - F.col("booked_total")).cast(RECONCILE))


def _reasons(missing_id_part, bad_stamp, unknown_concept=None):
    flags = [
        F.when(bad_stamp, F.lit("bad_audit_stamp")),
        F.when(missing_id_part, F.lit("missing_id_part")),
    ]
    if unknown_concept is not None:
        flags.append(F.when(unknown_concept, F.lit("unknown_concept")))
    return F.array_sort(F.array_compact(F.array(*flags)))


def _bad_stamp():
    return F.col("movement_sequence_id").isNotNull() & audit_timestamp("movement_sequence_id").isNull()


def flag_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with ``reasons``: why a row would book a null id or null audit times."""
    missing = reduce(
        lambda a, b: a | b,
        [F.col(c).isNull() for c in
         ("associated_contract_account_id", "gl_account_date", "movement_sequence_id", "settlement_date")],
    )
    return receipts.withColumn("reasons", _reasons(missing, _bad_stamp()))


def flag_movements(movements: DataFrame, catalog: DataFrame, **kwargs) -> DataFrame:
    """Movements with ``reasons``; ``unknown_concept`` marks rows the catalog join would drop."""
    missing = reduce(
        lambda a, b: a | b,
        [F.col(c).isNull() for c in
         ("associated_contract_account_id", "gl_account_date", "movement_sequence_id", "concept_id")],
    )
    checked = with_known_concept(movements, catalog, **kwargs)
    unknown = F.col("concept_id").isNotNull() & ~F.col("_known_concept")
    return checked.withColumn("reasons", _reasons(missing, _bad_stamp(), unknown)).drop("_known_concept")


def quarantine_status(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    )


def id_collisions(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Ids that two or more distinct (branch, account) pairs produce, per source."""
    ids = receipts.select(
        F.lit("receipts").alias("source"), receipt_key().alias("g_movement_id"),
        "contract_entity_branch_id", "associated_contract_account_id",
    ).unionByName(
        movements.select(
            F.lit("movements").alias("source"), movement_key().alias("g_movement_id"),
            "contract_entity_branch_id", "associated_contract_account_id",
        )
    )
    return (
        ids.where(F.col("g_movement_id").isNotNull())
        .groupBy("source", "g_movement_id")
        .agg(
            F.countDistinct("contract_entity_branch_id", "associated_contract_account_id").alias("account_pairs"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("account_pairs") >= 2)
    )
