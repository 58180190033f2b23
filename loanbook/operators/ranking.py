"""Exact ranks within large groups without sending a whole group to one task.

``rank() OVER (PARTITION BY day ORDER BY total DESC)`` sorts every account of a
day in a single task. Here the value axis is cut into ranges at quantile
boundaries from a mergeable sketch, and the rank of a value is

    1 + (rows of its group in the ranges above its own)
      + (rows of its group and range with a strictly larger value).

Rows are first counted per (group, range, value), so a value shared by very
many rows (a common round amount) is one counted row before any window runs;
the window then orders the distinct values of one range, and the ranks join
back to the rows on (group, value). Equal values always share a range, so the
result is exactly SQL's ``rank()`` (ties share a rank, the next rank skips)
whatever the quality of the boundaries; the sketch only decides how evenly the
work spreads.

The boundaries are ``ranges - 1`` numbers, fetched once and compiled into a
plain comparison expression (no per-row lambda). The input is checkpointed
first, so it is computed once although several steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def range_boundaries(df: DataFrame, value_col: str, ranges: int, accuracy: int) -> list:
    cuts = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(value_col, cuts, accuracy).alias("bounds")).collect()[0]
    return sorted(set(row.bounds or []))


def rank_descending(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank",
                    ranges: int = 64, accuracy: int = 1_000, checkpoint: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows of the same group with a strictly larger value.

    Null values rank after every non-null value of their group, as in SQL.
    """
    base = df.checkpoint() if checkpoint else df
    bounds = range_boundaries(base, value_col, ranges, accuracy)
    value = F.col(value_col)
    # Range 0 holds the largest values: count the boundaries a value lies below.
    below = sum(((value < F.lit(b)).cast("int") for b in bounds), F.lit(0))
    with_range = base.withColumn("_range", F.when(value.isNull(), F.lit(len(bounds) + 1)).otherwise(below))

    per_value = with_range.groupBy(*group_cols, "_range", value_col).agg(F.count(F.lit(1)).alias("_n"))
    sizes = per_value.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_n"))
    higher_ranges = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range; adaptive execution broadcasts it once measured small.
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(higher_ranges), F.lit(0))).drop("_n")
    larger_values = (
        Window.partitionBy(*group_cols, "_range").orderBy(value.desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        per_value.withColumn("_larger", F.coalesce(F.sum("_n").over(larger_values), F.lit(0)))
        .join(offsets, [*group_cols, "_range"])
        .select(
            *[F.col(c).alias(f"_k_{c}") for c in group_cols],
            F.col(value_col).alias("_k_value"),
            (F.col("_offset") + F.col("_larger") + 1).cast("int").alias(rank_col),
        )
    )
    match = F.col(value_col).eqNullSafe(F.col("_k_value"))
    for c in group_cols:
        match = match & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return (
        with_range.join(ranks, match, "left")
        .drop("_range", "_k_value", *[f"_k_{c}" for c in group_cols])
    )
