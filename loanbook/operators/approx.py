"""Approximate statistics from mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` both merge partial sketches, so each task
summarizes its share and the shuffle carries sketches of bounded size, never
the raw values of a group. ``percentile_approx`` returns a value that occurs
in the data, with rank error at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import audit_timestamp

# Relative standard error of the distinct-account estimate; about 1%.
DISTINCT_RSD = 0.01
# Rank accuracy of quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts(receipts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    account = F.when(
        F.col("associated_contract_account_id").isNotNull(),
        F.struct("contract_entity_branch_id", "associated_contract_account_id"),
    )
    return receipts.groupBy("transaction_date").agg(
        F.approx_count_distinct(account, rsd).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).alias("receipt_rows"),
    )


def amount_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("gf_detail_loan_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy("g_detail_loan_type")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
        .select(
            "g_detail_loan_type",
            "line_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def audit_lags(table: DataFrame, source: str) -> DataFrame:
    """Seconds from midnight of the transaction date to the audit stamp, readable stamps only."""
    ts = audit_timestamp("movement_sequence_id")
    lag = F.unix_timestamp(ts) - F.unix_timestamp(F.col("transaction_date").cast("timestamp"))
    return table.select(F.lit(source).alias("source"), lag.alias("lag")).where(F.col("lag").isNotNull())


def lag_quantiles(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        lags.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "source",
            "rows",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p95_seconds"),
            F.col("_q")[2].cast("long").alias("p99_seconds"),
        )
    )
