"""Session settings the jobs are tuned for, and the shared work folder they write to."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and partition counts from measured shuffle
# sizes: it turns a join into a broadcast only when the measured side is small,
# splits skewed join partitions (one very busy account can hold a large share
# of a day's receipts; every join here keeps that side on the left, where a
# left outer join can be split) and coalesces small ones.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # State that only grows is kept on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "loanbook",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Settings that hold for what runs inside the block; the earlier ones return afterwards."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate or output tables need a shared folder"
        )
    return base.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of ``job``."""
    return f"{shared_folder(spark)}/loanbook/{job}/{uuid.uuid4().hex}"


#: Tables that :func:`stored` has written in this process, in order.
_written: list[str] = []


def stored_so_far() -> int:
    """How many tables :func:`stored` has written; to be given back to it as ``since``."""
    return len(_written)


def stored(table: DataFrame, job: str, since: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``table`` to the shared folder and read it back: later passes start from it, also after a lost executor.

    With ``since``, the tables written from then on only led to this one and are removed once it is complete.
    A filter on the columns ``by`` then reads only the rows it keeps; these columns come last.
    """
    spark = table.sparkSession
    path = work_folder(spark, job)
    table.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    if since is not None:
        for old in _written[since:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del _written[since:]
    _written.append(path)
    return spark.read.schema(table.schema).parquet(path)
