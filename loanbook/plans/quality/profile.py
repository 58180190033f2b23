"""A profile of every input column per delivery date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loanbook.schema import INPUT_SCHEMAS
from loanbook.sources.parquet import read_table

#: The column that dates a table's deliveries; the catalog is delivered as a whole.
DATES = {"receipts": "transaction_date", "movements": "transaction_date", "accounts": "information_date", "catalog_values": None}


def column_profile(table: DataFrame, date: str | None) -> DataFrame:
    """Per date and column: rows, nulls, distinct values, rows of the most frequent value, smallest and largest value.

    Rows are first counted per value, so a frequent value is one row from then on and distinct counts are exact.
    Numbers compare as numbers, all else as text.
    """
    numbers = [f.name for f in table.schema.fields if isinstance(f.dataType, DecimalType)]
    day = F.col(date) if date else F.lit(None).cast("date")
    texts = table.select(day.alias("data_date"), *(F.col(c).cast("string").alias(c) for c in table.columns))
    long = texts.unpivot(["data_date"], table.columns, "column_name", "value")
    values = long.groupBy("data_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(F.col("column_name").isin(numbers), F.expr("try_cast(value as decimal(38,2))"))
    held = F.when(F.col("value").isNotNull(), F.struct(number.alias("number"), "value"))
    return values.groupBy("data_date", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("top_count"),
        F.min(held)["value"].alias("min_value"), F.max(held)["value"].alias("max_value"),
    )


def inputs_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of all four inputs, to notice an incomplete or changed delivery before it is booked."""
    profiles = [column_profile(read_table(spark, folder, name), date).select(F.lit(name).alias("table_name"), "*") for name, date in DATES.items()]
    return reduce(DataFrame.unionByName, profiles)


def _column_sql(table: str, date: str | None, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, {date or "CAST(NULL AS DATE)"} AS data_date, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    coalesce(list_max(map_values(histogram({column}))), 0) AS top_count,
    CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value
FROM {table} GROUP BY data_date HAVING count(*) > 0"""


INPUTS_PROFILE_SQL = "\nUNION ALL ".join(_column_sql(table, date, column) for table, date in DATES.items() for column in INPUT_SCHEMAS[table].names)
