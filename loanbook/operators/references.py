"""Finding the account that a miswritten branch or account means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFERENCE = ["contract_entity_branch_id", "associated_contract_account_id"]
#: How a reference can differ from the account it means, in the order in which the rules are tried.
RULES = ["format", "shifted", "branch"]
ACCOUNT_LENGTH = 10


def _rule_keys(branch: str, account: str) -> Column:
    """Per rule, the text in which a reference equals the account it means; edge spaces never count."""
    b, a = F.trim(branch), F.trim(account)
    filled = F.when(F.char_length(a) < ACCOUNT_LENGTH, F.lpad(a, ACCOUNT_LENGTH, "0")).otherwise(a)
    keys = [F.concat(b, F.lit("\n"), filled), F.concat(b, a), filled]
    return F.explode(F.array(*(F.struct(F.lit(i).alias("rule"), key.alias("key")) for i, key in enumerate(keys)))).alias("match")


def reference_repairs(receipts: DataFrame, movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every (branch, account) of receipts or movements that is no known account, with the known one that it means.

    ``rule`` is the first that finds a known account and ``candidates`` how many it finds; only a single one is a
    repair. Rows are counted per reference before anything is joined.
    """
    counted = [
        table.where(F.col(REFERENCE[1]).isNotNull()).groupBy(*REFERENCE).agg(
            *(F.count(F.lit(1) if own else F.lit(None)).alias(name) for name, own in (("receipt_rows", i == 0), ("movement_rows", i == 1)))
        )
        for i, table in enumerate((receipts, movements))
    ]
    used = counted[0].unionByName(counted[1]).groupBy(*REFERENCE).agg(F.sum("receipt_rows").alias("receipt_rows"), F.sum("movement_rows").alias("movement_rows"))
    known = accounts.select(F.col("concatenated_entity_branch_id").alias(REFERENCE[0]), F.col("account_id").alias(REFERENCE[1])).dropna().distinct()
    unknown = used.join(known, REFERENCE, "left_anti")
    found = known.select(F.struct(*REFERENCE).alias("meant"), _rule_keys(*REFERENCE)).groupBy("match.rule", "match.key").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("meant").alias("meant")
    )
    matched = unknown.select("*", _rule_keys(*REFERENCE)).select(*unknown.columns, "match.*").join(found, ["rule", "key"], "left")
    first = F.min(F.when(F.col("candidates") > 0, F.struct("rule", "candidates", "meant")))
    best = matched.groupBy(*unknown.columns).agg(first.alias("best"))
    single = F.when(F.col("best.candidates") == 1, F.col("best.meant"))
    return best.select(
        *REFERENCE, F.get(F.array(*map(F.lit, RULES)), F.col("best.rule")).alias("rule"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        single[REFERENCE[0]].alias("repaired_branch"), single[REFERENCE[1]].alias("repaired_account"), "receipt_rows", "movement_rows",
    )


def with_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``rows`` with each repaired branch and account in place of the miswritten one, all else unchanged."""
    known = repairs.where("candidates = 1").select(*REFERENCE, "repaired_branch", "repaired_account")
    joined = rows.join(known, REFERENCE, "left")
    repaired = dict(zip(REFERENCE, ("repaired_branch", "repaired_account")))
    return joined.select(*(F.coalesce(repaired[c], c).alias(c) if c in repaired else c for c in rows.columns))
