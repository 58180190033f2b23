"""The cutoff date of a stored ledger, fixed by its first run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanbook.config import LedgerConfig


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_kept_cutoff(spark: SparkSession, path: str, cfg: LedgerConfig) -> LedgerConfig:
    """``cfg`` with the cutoff date kept at ``path``; the first run resolves and keeps it.

    So a run past midnight, or a later resume, stamps the same date as before. Asking for another date than
    the kept one is an error, since one ledger has one cutoff.
    """
    kept = read_if_written(spark, path, "cutoff_date date").first()
    if kept is None:
        date = F.current_date() if cfg.cutoff is None else F.lit(cfg.cutoff)
        spark.range(1).select(date.alias("cutoff_date")).coalesce(1).write.mode("overwrite").parquet(path)
        kept = spark.read.schema("cutoff_date date").parquet(path).first()
    if cfg.cutoff not in (None, kept.cutoff_date):
        raise ValueError(f"this ledger was begun with the cutoff date {kept.cutoff_date}")
    return replace(cfg, cutoff_date=kept.cutoff_date)
