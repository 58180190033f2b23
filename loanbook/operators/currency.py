"""Currency lookups against the daily account-master snapshot.

Accounts match by exact branch and account text on the snapshot of the line's
own business date. Receipt lines repeat once per matching snapshot row;
movements take, per movement id, the set of distinct currencies found for any
labelled row carrying that id. The snapshot is never deduplicated beforehand:
a repeated snapshot row repeats receipt lines, and the ledger books them so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import normalize_currency

CURRENCY = "g_detail_loan_currency_id"

LINE_ACCOUNT = ("contract_entity_branch_id", "associated_contract_account_id")

#: Tasks, and so files, that the rows of one date are spread over at most when they are gathered by date.
DATE_PARTS = 16

GATHERED_JOIN_SETTINGS = {
    # Lets a join use rows gathered by :func:`gathered_by_date` as they are, though it compares more columns than date and part.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Moved rows grow some tenfold in memory once they are ledger lines, so a task takes few of them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Snapshots measured to be this small in every task are looked up by hash; otherwise all receipts are held to be sorted.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


def gathered_by_date(rows: DataFrame, date: str, *keys: str, part: str = "_part") -> DataFrame:
    """Rows of one date in a few tasks, those with equal ``keys`` in the same one; ``part`` tells them apart."""
    return rows.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(DATE_PARTS))).hint("rebalance", date, part)


def account_currencies(accounts: DataFrame) -> DataFrame:
    """Snapshot rows as join keys plus normalized currency, repeats kept."""
    return accounts.select(
        F.col("concatenated_entity_branch_id").alias("_acc_branch"),
        F.col("account_id").alias("_acc_account"),
        F.col("information_date").alias("_acc_date"),
        normalize_currency("currency_id").alias(CURRENCY),
    )


def _account_match(left: DataFrame, acc: DataFrame):
    return (
        (left["contract_entity_branch_id"] == acc["_acc_branch"])
        & (left["associated_contract_account_id"] == acc["_acc_account"])
        & (left["gf_operation_date"] == acc["_acc_date"])
    )


def attach_currency(lines: DataFrame, accounts: DataFrame, by_date: bool = False) -> DataFrame:
    """Left-join lines to the snapshot of their ``gf_operation_date``; one row per match.

    Lines without a match keep one row with a null currency. The snapshot is
    not broadcast by hint: adaptive execution converts the join to a broadcast
    at run time when the day's snapshot is measured to be small, and otherwise
    keeps a sort-merge join whose skewed partitions (a very busy account) it
    splits. With ``by_date``, the lines are moved once, for the join and to
    leave it gathered by date; a busy account then fills a task with one date's
    lines at most.
    """
    acc = account_currencies(accounts)
    if by_date:
        lines = lines if "_part" in lines.columns else gathered_by_date(lines, "gf_operation_date", *LINE_ACCOUNT)
        acc = gathered_by_date(acc, "_acc_date", "_acc_branch", "_acc_account", part="_acc_part")
        match = _account_match(lines, acc) & (lines["_part"] == acc["_acc_part"])
    else:
        match = _account_match(lines, acc)
    return lines.join(acc, match, "left").drop("_acc_branch", "_acc_account", "_acc_date", "_acc_part", "_part")


def movement_currency_lookup(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """(g_movement_id, currency) for each labelled row and matching snapshot row.

    One row per match, or one row with null currency when the row's account is
    missing from its day's snapshot. Keeps ``gf_operation_date`` for keyed use.
    """
    acc = account_currencies(accounts)
    joined = labelled.join(acc, _account_match(labelled, acc), "left")
    return joined.select("gf_operation_date", "g_movement_id", CURRENCY)


def movement_currency_sets(labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (date, id, currency) over the labelled rows with a non-null id.

    The labelled rows are first reduced to their distinct (date, id, branch,
    account), which a partial aggregation does before any shuffle, so a busy
    account, or a movement delivered many times over, sends one key per id to
    the join rather than every row. The join back onto the movements then
    shuffles both of its sides itself, which keeps it eligible for adaptive
    skew-join splitting when one id carries very many rows.
    """
    keys = labelled.where(F.col("g_movement_id").isNotNull()).select(
        "gf_operation_date", "g_movement_id", "contract_entity_branch_id", "associated_contract_account_id"
    ).distinct()
    return movement_currency_lookup(keys, accounts).distinct()


def attach_movement_currency(labelled: DataFrame, accounts: DataFrame, by_date: bool = False) -> DataFrame:
    """Each labelled movement once per distinct currency of its id on its date, gathered by date if ``by_date``.

    A row with a null id cannot match any currency set and keeps one row with a
    null currency, even when its account exists.
    """
    keys = ["gf_operation_date", "g_movement_id"]
    if by_date:
        # As movement_currency_sets, but each distinct() finds its rows gathered for the join that follows.
        named = labelled.where(F.col("g_movement_id").isNotNull()).select(*keys, *LINE_ACCOUNT)
        found = attach_currency(gathered_by_date(named, "gf_operation_date", *LINE_ACCOUNT).distinct(), accounts, by_date)
        sets = gathered_by_date(found.select(*keys, CURRENCY), *keys).distinct()
        return gathered_by_date(labelled, *keys).join(sets, [*keys, "_part"], "left").drop("_part")
    return labelled.join(movement_currency_sets(labelled, accounts), keys, "left")
