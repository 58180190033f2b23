"""Corpus tables: reading them, and writing a job's intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators.skew import salted_key_join
from loanbook.session import session_settings, stored
from loanbook.sources import parquet


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` (documents, benchmark, labels, conversations) of a corpus folder."""
    return spark.read.parquet(parquet.table_path(folder, name))


__all__ = ["joined_by_key", "most_frequent", "read_corpus", "sent_whole_if_small", "small_batches", "stored"]

#: Whole texts that travel to Python together: some megabytes, where Spark's own 10,000 rows are tens of them.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession):
    """Python steps that run inside the block get few texts at a time.

    An executor holds a batch several times over, in its own memory and in that of each Python worker.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)})


#: Rows of a few numbers each that are sent whole to every executor: some tens of megabytes.
SENT_ROWS = 500_000


def sent_whole_if_small(side: DataFrame, most: int = SENT_ROWS, entries_per_row: int = 1) -> DataFrame:
    """A narrow join side, broadcast if it has ``most`` rows at most; beyond, both sides are shuffled.

    So are they if its arrays hold more entries than that; of small ones, ``entries_per_row`` take the room of a row.
    """
    if side.limit(most + 1).count() > most:
        return side
    lists = [F.coalesce(F.size(f.name), F.lit(0)) for f in side.schema.fields if isinstance(f.dataType, T.ArrayType)]
    entries = side.agg(F.sum(reduce(Column.__add__, lists))).first()[0] if lists else 0
    return F.broadcast(side) if (entries or 0) <= most * entries_per_row else side


def joined_by_key(rows: DataFrame, per_key: DataFrame, keys: list[str], rows_per_key: str, most: int = SENT_ROWS) -> DataFrame:
    """``rows`` that have a row in the stored table ``per_key``, with its columns: one row per key, counting those of ``rows``.

    Up to ``most`` keys travel to the rows; beyond, both sides are shuffled and frequent keys spread over several tasks.
    """
    if per_key.limit(most + 1).count() <= most:
        return rows.join(F.broadcast(per_key), keys)
    return salted_key_join(rows, per_key, keys, rows_per_key)


#: Tasks that hand frequent entries to the driver, whatever the size of the corpus.
HANDING_TASKS = 8


def most_frequent(counted: DataFrame, key: str, size: int) -> list[Row]:
    """The ``size`` rows of largest ``n``, ties in order of ``key``.

    First only the numbers of rows per level of ``n`` are looked at, sixteen levels to a doubling. They tell from which
    level on there are enough rows, and just those go to a fixed number of tasks, each of which hands over ``size`` at most.
    """
    counted = stored(counted, "counted")
    level = F.floor(16 * F.log2("n"))
    least, taken = None, 0
    for row in counted.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("level")).collect():
        if taken < size:
            least, taken = row.level, taken + row.rows
    if least is None:
        return []
    return counted.where(level >= least).repartition(HANDING_TASKS).orderBy(F.desc("n"), key).limit(size).collect()
