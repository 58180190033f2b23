"""Joining many rows to one row per key when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task. When the per-key side
was aggregated on the join key it arrives already partitioned, so adaptive
execution cannot split a hot key's task either. :func:`salted_key_join`
spreads each hot key over several tasks instead:

* the keys holding more than ``rows_per_task`` rows, and more than one
  ``MOST_HOT_KEYS``-th of all rows, are listed with how many tasks each needs;
  no more than ``MOST_HOT_KEYS`` keys can be that large, whatever the size of
  the data, so the list is broadcast;
* each row of a hot key draws a salt among its key's tasks (copies of one row
  draw independently, so even a row delivered very many times is spread);
* the key's single row is repeated once per salt.

Any salt finds the same per-key row, so the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Upper bound of the broadcast list of hot keys.
MOST_HOT_KEYS = 10_000


def hot_key_size(per_key: DataFrame, rows_per_key: str, rows_per_task: int) -> int:
    """Rows above which a key is spread: at most ``MOST_HOT_KEYS`` keys can hold more."""
    total = per_key.agg(F.sum(rows_per_key)).first()[0] or 0
    return max(rows_per_task, total // MOST_HOT_KEYS)


def salted_key_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: list[str],
    rows_per_key: str,
    rows_per_task: int = 1_000_000,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``per_key`` (one row per key, counting its rows in ``rows_per_key``)."""
    rows_per_task = hot_key_size(per_key, rows_per_key, rows_per_task)
    hot = per_key.where(F.col(rows_per_key) > rows_per_task).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys],
        F.ceil(F.col(rows_per_key) / F.lit(rows_per_task)).cast("int").alias("_salts"),
    )
    hot = F.broadcast(hot)

    def with_salts(df: DataFrame) -> DataFrame:
        match = None
        for k in keys:
            cond = df[k].eqNullSafe(hot[f"_hot_{k}"])
            match = cond if match is None else match & cond
        return df.join(hot, match, "left").drop(*[f"_hot_{k}" for k in keys])

    salted_rows = with_salts(rows).withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.floor(F.rand(17) * F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    repeated_keys = with_salts(per_key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_rows.join(repeated_keys, [*keys, "_salt"], how).drop("_salt")
