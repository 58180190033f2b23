"""Ledger lines that a new booking has more copies of than the stored ledger, without moving every line to compare it.

Equal lines have the same date and movement id, so lines are first compared a group of one date and id at a time, by a
few numbers per group: a 64-bit checksum where the date was stored before, the count of lines and of their types where
it was not. Only lines of groups that these numbers do not settle are compared column by column. Two different groups
with one checksum would go unnoticed: a chance of 1 in 10^19 for each changed group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import COMPONENT_LABELS
from loanbook.schema import LEDGER_COLUMNS
from loanbook.session import stored

DATE, ID, TYPE = "gf_operation_date", "g_movement_id", "g_detail_loan_type"

#: Groups to compare that are sent whole to every executor, some 60 bytes each. More are joined by shuffling.
SENT_GROUPS = 4_000_000


def line_checksum() -> Column:
    """A 64-bit hash of all columns; hashing skips nulls, so each column is followed by its number."""
    return F.xxhash64(*[part for i, name in enumerate(LEDGER_COLUMNS) for part in (F.col(name), F.lit(i))])


def line_group() -> Column:
    """Equal for equal lines, and for lines of one date and movement id; a line without an id is a group with its copies."""
    return F.xxhash64(DATE, ID, F.when(F.col(ID).isNull(), line_checksum()))


def type_bit() -> Column:
    """One of 63 bits for the type of a line; no two receipt components share one."""
    component = F.array_position(F.array(*[F.lit(label) for label in COMPONENT_LABELS]), F.col(TYPE))
    n = len(COMPONENT_LABELS) + 1
    other = n + F.pmod(F.coalesce(F.xxhash64(TYPE), F.lit(0)), F.lit(63 - n))
    place = F.when(component > 0, component).otherwise(other)
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def unsettled_groups(fresh: DataFrame, before: DataFrame, known: Column) -> DataFrame:
    """Groups of ``known`` dates that changed, and of other dates those that may hold equal lines."""
    none = F.lit(0).cast("long")

    def numbers(lines: DataFrame, sign: int) -> DataFrame:
        checksum = line_checksum()
        return lines.select(
            line_group().alias("line_group"),
            # Two halves, since sums of whole checksums would overflow.
            F.when(known, sign * checksum.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(none).alias("low"),
            F.when(known, sign * F.shiftrightunsigned(checksum, 32)).otherwise(none).alias("high"),
            F.when(known, none).otherwise(F.lit(1)).alias("lines"),
            F.when(known, none).otherwise(type_bit()).alias("types"),
        )

    groups = numbers(fresh, 1).unionByName(numbers(before, -1)).groupBy("line_group").agg(
        F.sum("low").alias("low"), F.sum("high").alias("high"), F.sum("lines").alias("lines"), F.bit_or("types").alias("types")
    )
    changed = (F.col("low") != 0) | (F.col("high") != 0) | (F.col("lines") > F.bit_count("types"))
    return groups.where(changed).select("line_group")


def gained_lines(fresh: DataFrame, before: DataFrame, known_dates: list[dt.date]) -> DataFrame:
    """Each distinct line with more copies in ``fresh`` than in ``before``, with ``copies_added``.

    ``known_dates`` are the dates found in ``before``. All that is taken from ``before`` is stored when this returns,
    so it may change afterwards; ``fresh`` is read again.
    """
    known = F.coalesce(F.col(DATE).isin(known_dates), F.lit(False))
    groups = stored(unsettled_groups(fresh, before, known), "unsettled_groups")
    if groups.limit(SENT_GROUPS + 1).count() <= SENT_GROUPS:
        groups = F.broadcast(groups)

    def among(lines: DataFrame, how: str) -> DataFrame:
        return lines.withColumn("line_group", line_group()).join(groups, "line_group", how).select(*LEDGER_COLUMNS)

    copies = among(fresh, "left_semi").withColumn("_copies", F.lit(1)).unionByName(
        among(before, "left_semi").withColumn("_copies", F.lit(-1))
    )
    compared = copies.groupBy(*LEDGER_COLUMNS).agg(F.sum("_copies").alias("copies_added")).where("copies_added > 0")
    single = among(fresh.where(~known), "left_anti").withColumn("copies_added", F.lit(1).cast("long"))
    return single.unionByName(stored(compared, "compared_lines"))
