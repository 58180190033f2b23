"""Matching each reversal of capital with the payment it cancels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCOUNT = ["contract_entity_branch_id", "associated_contract_account_id"]
CAPITAL = "movement_capital_amount"


def matched_reversals(receipts: DataFrame) -> DataFrame:
    """One row per reversal (negative capital) with the date of the payment it cancels, null if there is none.

    A reversal cancels the latest earlier payment of its account and amount that is still open. Open payments so form
    a stack: payments raise it and reversals take from its top. The height before and after each day follows from
    running sums, and a reversal taken at some height cancels the last payment that raised the stack to it. Receipts are
    counted per account, amount and day first, so the stack of a busy account has one entry per day. Repeated rows
    count once; reversals without an account match nothing.
    """
    key = [*ACCOUNT, "_amount"]
    amount = F.abs(CAPITAL).alias("_amount")
    reversed_keys = receipts.where(F.col(CAPITAL) < 0).select(*ACCOUNT, amount).distinct()
    reversals = receipts.where(F.col(CAPITAL) < 0).distinct()
    payments = receipts.where(F.col(CAPITAL) > 0).withColumn("_amount", F.abs(CAPITAL)).join(reversed_keys, key, "left_semi")
    rows = reversals.unionByName(payments.select(*receipts.columns).distinct())
    days = rows.groupBy(*ACCOUNT, amount, "transaction_date").agg(F.count_if(F.col(CAPITAL) > 0).alias("_paid"), F.count_if(F.col(CAPITAL) < 0).alias("_reversed"))

    so_far = Window.partitionBy(*key).orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("_balance")
    heights = days.withColumn("_balance", F.sum(F.col("_paid") - F.col("_reversed")).over(so_far))
    after = balance - F.least(F.min("_balance").over(so_far), F.lit(0))  # a reversal of nothing leaves the stack empty
    heights = heights.withColumn("_after", after)
    before = F.coalesce(F.lag("_after").over(Window.partitionBy(*key).orderBy("transaction_date")), F.lit(0))
    heights = heights.withColumns({"_low": before, "_high": before + F.col("_paid")})

    day = F.struct("transaction_date", "_low", "_high", "_reversed")
    stacks = heights.groupBy(*key).agg(F.array_sort(F.collect_list(day)).alias("_days"))
    taken = stacks.select(*key, F.filter("_days", lambda x: x["_high"] > x["_low"]).alias("_raised"), F.explode(F.filter("_days", lambda x: x["_reversed"] > 0)).alias("_day"))
    taken = taken.select(*key, "_raised", "_day", F.explode(F.sequence(F.lit(1), F.col("_day._reversed"))).alias("_nth"))
    height = F.col("_day._high") - F.col("_nth") + 1
    raising = F.filter("_raised", lambda x: (x["transaction_date"] <= F.col("_day.transaction_date")) & (x["_low"] < height) & (height <= x["_high"]))
    cancelled = F.when(F.col(ACCOUNT[1]).isNotNull() & (height > 0), F.get(raising, F.size(raising) - 1)["transaction_date"])
    return taken.select(
        *ACCOUNT, (-F.col("_amount")).cast("decimal(17,2)").alias(CAPITAL),
        F.col("_day.transaction_date").alias("reversal_date"), cancelled.alias("payment_date"),
    )
