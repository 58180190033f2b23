"""The account-master snapshots: currency sets, history, gaps and as-of lookups.

Everything starts from one aggregation to (account, snapshot date), which a
partial aggregation reduces before the shuffle; windows then run per account
over at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions import normalize_currency
from loanbook.operators.components import component_lines

ACCOUNT = ["concatenated_entity_branch_id", "account_id"]


def with_null_first(values, has_null):
    """The sorted distinct non-null values, with a leading null when the group had one."""
    return F.when(has_null, F.concat(F.array(F.lit(None).cast(T.StringType())), values)).otherwise(values)


def daily_currency_sets(accounts: DataFrame) -> DataFrame:
    """Per (account, date): the set of normalized currencies (null a member) and the row count."""
    ccy = normalize_currency("currency_id")
    grouped = accounts.groupBy(*ACCOUNT, "information_date").agg(
        F.array_sort(F.collect_set(ccy)).alias("_values"),
        F.max(ccy.isNull()).alias("_has_null"),
        F.count(F.lit(1)).alias("snapshot_rows"),
    )
    return grouped.select(
        *ACCOUNT,
        "information_date",
        with_null_first(F.col("_values"), F.col("_has_null")).alias("currencies"),
        "snapshot_rows",
    )


def conflicting_currency(accounts: DataFrame) -> DataFrame:
    """Account-days whose snapshot rows carry two or more distinct currencies."""
    return daily_currency_sets(accounts).where(F.size("currencies") >= 2).select(
        "information_date", *ACCOUNT, "currencies", "snapshot_rows"
    )


def _set_text(col):
    """A text form of a currency set that tells null from '' and compares exactly."""
    return F.array_join(F.transform(col, lambda x: F.coalesce(F.concat(F.lit("="), x), F.lit("~"))), "\u0001")


def currency_history(accounts: DataFrame) -> DataFrame:
    """Runs of consecutive snapshot dates over which an account kept the same currency set."""
    sets = daily_currency_sets(accounts).withColumn("_key", _set_text(F.col("currencies")))
    by_date = Window.partitionBy(*ACCOUNT).orderBy("information_date")
    starts = sets.withColumn(
        "_start", F.coalesce(F.lag("_key").over(by_date) != F.col("_key"), F.lit(True)).cast("int")
    ).withColumn("_run", F.sum("_start").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(*ACCOUNT, "_run").agg(
        F.min("information_date").alias("valid_from"),
        F.max("information_date").alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("snapshot_days"),
        F.first("currencies").alias("currencies"),
    ).drop("_run")


def snapshot_gaps(accounts: DataFrame) -> DataFrame:
    """Calendar days between an account's first and last snapshot on which it has none."""
    days = accounts.select(*ACCOUNT, "information_date").distinct()
    by_date = Window.partitionBy(*ACCOUNT).orderBy("information_date")
    with_prev = days.withColumn("_prev", F.lag("information_date").over(by_date))
    gaps = with_prev.where(F.datediff("information_date", "_prev") > 1)
    return gaps.select(
        *ACCOUNT,
        F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub("information_date", 1))).alias("missing_date"),
    )


def latest_snapshot(accounts: DataFrame) -> DataFrame:
    """Each account's first and last snapshot dates, days seen and its currencies on the last."""
    sets = daily_currency_sets(accounts)
    return sets.groupBy(*ACCOUNT).agg(
        F.min("information_date").alias("first_date"),
        F.max("information_date").alias("last_date"),
        F.max_by("currencies", "information_date").alias("currencies"),
        F.count(F.lit(1)).cast("int").alias("snapshot_days"),
    )


def currency_as_of(receipts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each receipt with the currencies of its account's latest snapshot on or before its date.

    Receipts are reduced to distinct (account, transaction date) keys before
    the as-of step, so a window per account holds at most one row per calendar
    day from each side, however many receipts the account has. The keys then
    meet the snapshot rows of their as-of date, and the receipts meet the keys
    in one equi-join.
    """
    keys = receipts.where(F.col("associated_contract_account_id").isNotNull()).select(
        F.col("contract_entity_branch_id").alias("concatenated_entity_branch_id"),
        F.col("associated_contract_account_id").alias("account_id"),
        F.col("transaction_date").alias("_day"),
        F.lit(1).alias("_kind"),
    ).distinct()
    snapshots = accounts.select(*ACCOUNT, F.col("information_date").alias("_day"), F.lit(0).alias("_kind")).distinct()
    timeline = keys.unionByName(snapshots)
    upto = Window.partitionBy(*ACCOUNT).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    resolved = (
        timeline.withColumn("snapshot_date", F.max(F.when(F.col("_kind") == 0, F.col("_day"))).over(upto))
        .where((F.col("_kind") == 1) & F.col("snapshot_date").isNotNull())
        .select(*ACCOUNT, F.col("_day").alias("transaction_date"), "snapshot_date")
    )
    rows = accounts.select(
        *ACCOUNT,
        F.col("information_date").alias("snapshot_date"),
        normalize_currency("currency_id").alias("g_detail_loan_currency_id"),
    )
    key_currency = resolved.join(rows, [*ACCOUNT, "snapshot_date"]).select(
        F.col("concatenated_entity_branch_id").alias("_b"),
        F.col("account_id").alias("_a"),
        F.col("transaction_date").alias("_t"),
        "snapshot_date",
        "g_detail_loan_currency_id",
    )
    match = (
        (receipts["contract_entity_branch_id"] == key_currency["_b"])
        & (receipts["associated_contract_account_id"] == key_currency["_a"])
        & (receipts["transaction_date"] == key_currency["_t"])
    )
    return receipts.join(key_currency, match, "left").select(
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "transaction_date",
        "movement_sequence_id",
        "snapshot_date",
        "g_detail_loan_currency_id",
    )


def payment_gaps(accounts: DataFrame, receipts: DataFrame) -> DataFrame:
    """How long each account went without a payment between its first and last snapshot.

    A payment day has at least one receipt that books a line. Days outside the account's snapshots do not count.
    """
    opened = accounts.groupBy(*ACCOUNT).agg(F.min("information_date").alias("first_date"), F.max("information_date").alias("last_date"))
    paid = component_lines(receipts).select(
        F.col("contract_entity_branch_id").alias("_branch"),
        F.col("associated_contract_account_id").alias("_account"),
        F.col("gf_operation_date").alias("_paid"),
    ).distinct()
    same_account = (F.col(ACCOUNT[0]) == F.col("_branch")) & (F.col(ACCOUNT[1]) == F.col("_account"))
    days = opened.join(paid, same_account & F.col("_paid").between(F.col("first_date"), F.col("last_date")), "left")
    day_before = F.date_sub("first_date", 1)
    previous = F.coalesce(F.lag("_paid").over(Window.partitionBy(*ACCOUNT).orderBy("_paid")), day_before)
    payments = days.withColumn("_gap", F.datediff("_paid", previous) - 1).groupBy(*ACCOUNT, "first_date", "last_date").agg(
        F.count("_paid").cast("int").alias("payment_days"), F.max("_paid").alias("last_payment_date"), F.max("_gap").alias("_gap")
    )
    unpaid = F.datediff("last_date", F.coalesce("last_payment_date", day_before))
    # greatest() skips the null gap of an account that never paid.
    return payments.withColumns({"days_unpaid": unpaid, "longest_gap": F.greatest("_gap", unpaid)}).drop("_gap")
