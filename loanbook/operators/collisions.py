"""Accounts that receipt ids cannot tell apart, grouped into connected components.

Two accounts are linked when rows of each produce the same receipt id. Each id
links its accounts as a star around the smallest of them (never all pairs), and
:mod:`loanbook.operators.linking` follows the links to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import receipt_key
from loanbook.operators.linking import connected_components


def collision_links(receipts: DataFrame) -> DataFrame:
    """Links (node, other) between accounts sharing a receipt id."""
    node = F.struct(
        F.col("contract_entity_branch_id").alias("b"), F.col("associated_contract_account_id").alias("a")
    )
    keyed = (
        receipts.where(F.col("associated_contract_account_id").isNotNull())
        .select(receipt_key().alias("k"), node.alias("node"))
        .where(F.col("k").isNotNull())
        .distinct()
    )
    hubs = keyed.groupBy("k").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    spokes = keyed.join(hubs, "k").where(F.col("node") != F.col("hub")).select("node", F.col("hub").alias("other"))
    return spokes.distinct()


def collision_groups(receipts: DataFrame) -> DataFrame:
    labels = connected_components(collision_links(receipts))
    return labels.select(
        F.col("node.b").alias("contract_entity_branch_id"),
        F.col("node.a").alias("associated_contract_account_id"),
        F.col("label.b").alias("group_branch"),
        F.col("label.a").alias("group_account"),
    )
