"""Inputs read as streams, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.schema import INPUT_SCHEMAS
from loanbook.sources.parquet import stream_path


#: Files count as new however old they are; by default those a week older than the newest are skipped.
ANY_AGE = "36500d"
#: Input bytes of a micro-batch, so that the first one is not the whole table.
BYTES_PER_BATCH = 64 * 2**30


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream input ``name`` from ``folder``; files are taken in arrival (modification) order."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("datetimeRebaseMode", "CORRECTED")
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = reader.option("maxFileAge", ANY_AGE).option(*bound)
    return reader.parquet(stream_path(folder, name))


def run_to_end(writer, output_path: str | None = None):
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start(output_path) if output_path else writer.trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return query
