"""Aggregations over booked lines: totals, pivots, running sums, rankings and activity.

Every aggregation here is algebraic (count, sum, min, max, mergeable sketches),
so Spark combines it partially on the map side before shuffling and a very
busy account or date costs one partial row per task, not a hot reducer.
Windows run only over already-aggregated rows whose groups are bounded by the
calendar (days per account, labels per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import COMPONENT_LABELS
from loanbook.operators.ranking import rank_descending

TOTAL = T.DecimalType(31, 2)

# Pivot column names of the six receipt components, in booking order.
PIVOT_COLUMNS = {
    "capital": "capital_amount",
    "taxes": "taxes_amount",
    "interest": "interest_amount",
    "FeePaid": "fee_paid_amount",
    "Mail Exp": "mail_exp_amount",
    "Gen Exp": "gen_exp_amount",
}


def daily_totals(ledger: DataFrame) -> DataFrame:
    """Line count and amount per (date, loan type, currency); null groups kept."""
    return ledger.groupBy("gf_operation_date", "g_detail_loan_type", "g_detail_loan_currency_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gf_detail_loan_amount").cast(TOTAL).alias("total_amount"),
    )


def type_pivot(ledger: DataFrame) -> DataFrame:
    """One row per (date, currency) with the six component totals side by side."""
    sums = [
        F.sum(F.when(F.col("g_detail_loan_type") == F.lit(label), F.col("gf_detail_loan_amount")))
        .cast(TOTAL)
        .alias(PIVOT_COLUMNS[label])
        for label in COMPONENT_LABELS
    ]
    return ledger.groupBy("gf_operation_date", "g_detail_loan_currency_id").agg(*sums)


def running_totals(lines: DataFrame) -> DataFrame:
    """Per account and component, each day's amount and the amount accumulated so far."""
    keys = ["contract_entity_branch_id", "associated_contract_account_id", "g_detail_loan_type"]
    daily = lines.groupBy(*keys, "gf_operation_date").agg(
        F.sum("gf_detail_loan_amount").cast(TOTAL).alias("day_amount")
    )
    so_far = Window.partitionBy(*keys).orderBy("gf_operation_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_amount", F.sum("day_amount").over(so_far).cast(TOTAL))


def branch_daily_summary(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("contract_entity_branch_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("receipt_rows"),
        F.countDistinct("associated_contract_account_id").alias("distinct_accounts"),
        F.sum("movement_capital_amount").alias("capital_total"),
        F.count_if(F.col("movement_capital_amount").isNull()).alias("null_capital_rows"),
    )


def branch_day_over_day(receipts: DataFrame) -> DataFrame:
    """Capital per branch and date next to the same branch's previous calendar day."""
    daily = receipts.groupBy("contract_entity_branch_id", "transaction_date").agg(
        F.sum("movement_capital_amount").alias("capital_total")
    )
    by_date = Window.partitionBy("contract_entity_branch_id").orderBy("transaction_date")
    prev_date = F.lag("transaction_date").over(by_date)
    prev_total = F.lag("capital_total").over(by_date)
    previous = F.when(F.date_add(prev_date, 1) == F.col("transaction_date"), prev_total)
    return daily.withColumn("previous_total", previous).withColumn(
        "change", F.col("capital_total") - F.col("previous_total")
    )


def account_totals(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    keys = [*extra_keys, "contract_entity_branch_id", "associated_contract_account_id"]
    return (
        lines.where(F.col("associated_contract_account_id").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("gf_detail_loan_amount").cast(TOTAL).alias("total_amount"))
    )


def top_accounts(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest totals, ranked 1..k, ties by branch then account.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so no task
    ever holds more than ``k`` rows per input partition.
    """
    order = [
        F.col("total_amount").desc(),
        F.col("contract_entity_branch_id").asc(),
        F.col("associated_contract_account_id").asc(),
    ]
    top = account_totals(lines).orderBy(*order).limit(k)
    # At most k rows remain; numbering them needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "total_amount",
    )


def account_daily_rank(lines: DataFrame) -> DataFrame:
    """Accounts of each date ranked by that day's total (ties share a rank)."""
    totals = account_totals(lines, ("gf_operation_date",))
    return rank_descending(totals, ["gf_operation_date"], "total_amount", "day_rank")


def operator_activity(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Receipts and movements booked per audit user and date (null user its own group)."""
    tagged = receipts.select(
        "user_audit_id", "transaction_date", F.lit(1).alias("_r"), F.lit(0).alias("_m")
    ).unionByName(movements.select("user_audit_id", "transaction_date", F.lit(0).alias("_r"), F.lit(1).alias("_m")))
    return tagged.groupBy("user_audit_id", "transaction_date").agg(
        F.sum("_r").cast("long").alias("receipt_rows"), F.sum("_m").cast("long").alias("movement_rows")
    )


def concept_mix(labelled: DataFrame) -> DataFrame:
    """Share of each label among the labelled movements of its date."""
    per_label = labelled.groupBy("gf_operation_date", "g_detail_loan_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gf_detail_loan_amount").alias("total_amount"),
    )
    day = Window.partitionBy("gf_operation_date")
    return per_label.withColumn("share_of_day", F.col("line_count") / F.sum("line_count").over(day))


def drop_report(states: DataFrame) -> DataFrame:
    """Per date and component: rows booked, dropped for a null term, dropped as not positive."""
    return states.groupBy("transaction_date", "g_detail_loan_type").agg(
        F.count_if(F.col("state") == "kept").alias("kept_count"),
        F.count_if(F.col("state") == "null").alias("null_count"),
        F.count_if(F.col("state") == "nonpositive").alias("nonpositive_count"),
    )
