"""Audit stamps: the movement sequence text read as a timestamp to the second."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape: yyyy-MM-dd-HH.mm.ss followed by a 1-6 digit fraction.
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}\.[0-9]{2}\.[0-9]{2}\.[0-9]{1,6}$"


def audit_timestamp(
    stamp: Column | str = "movement_sequence_id", pattern: str = "yyyy-MM-dd-HH.mm.ss.SSSSSS"
) -> Column:
    """Parse an audit stamp in the session time zone, dropping the fraction of a second.

    Text of any other shape, and impossible calendar values (February 30, hour
    24), give null instead of failing the query.
    """
    c = F.col(stamp) if isinstance(stamp, str) else stamp
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    return F.when(c.rlike(STAMP_SHAPE), F.date_trunc("second", parsed))


def arrival_day() -> Column:
    """The day a receipt or movement arrived: that of its audit stamp, or its transaction date if that is unreadable."""
    return F.coalesce(audit_timestamp().cast("date"), F.col("transaction_date"))
