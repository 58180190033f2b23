"""Connected components of a link table, by joins and per-node minima alone.

Links are rewired towards the smallest node in reach until every component is a star around its smallest node.
Two steps alternate: a node hands its smallest neighbour to its larger neighbours, then to its smaller ones.
Each pair of steps shortens the longest chain by a constant factor, so long chains take few rounds, and the
joins spread a node with very many links over several tasks. Links are written after each step, so that neither
the plan nor what the optimizer infers about its columns grows with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators.skew import salted_key_join
from loanbook.session import stored


def _joined_to_lowest(links: DataFrame, rows_per_task: int) -> DataFrame:
    """Directed links (node, near) with ``low``, the smallest among the node and its neighbours."""
    lowest = links.groupBy("node").agg(F.min(F.least("node", "near")).alias("low"), F.count(F.lit(1)).alias("_links"))
    return salted_key_join(links, lowest, ["node"], "_links", rows_per_task).select("node", "near", "low")


def _rewired(pairs: DataFrame) -> DataFrame:
    return stored(pairs.where(F.col("node") != F.col("near")).distinct(), "links")


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "near")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 24))).first())


def connected_components(links: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for links between columns ``node`` and ``other``.

    Nodes may be of any type that has an order. Repeated links and links in either direction count once; nodes
    linked only with themselves do not appear.
    """
    larger, smaller = F.greatest("node", "other"), F.least("node", "other")
    links = _rewired(links.select(larger.alias("node"), smaller.alias("near")))
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        outward = _joined_to_lowest(both, rows_per_task).where(F.col("near") > F.col("node"))
        links = _rewired(outward.select(F.col("near").alias("node"), F.col("low").alias("near")))
        inward = _joined_to_lowest(links, rows_per_task)
        links = _rewired(
            inward.select(F.explode(F.array(
                F.struct(F.col("node"), F.col("low").alias("near")), F.struct(F.col("near").alias("node"), F.col("low").alias("near"))
            )).alias("link")).select("link.*")
        )
        before, now = now, _fingerprint(links)
    label = F.col("near").alias("label")
    return links.select("node", label).unionByName(links.select(F.col("near").alias("node"), label).distinct())
