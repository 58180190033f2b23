"""The cutoff date stamped on every ledger line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cutoff_date(pinned: dt.date | None = None) -> Column:
    """The date of the run (``current_date()``, fixed once per query), or a pinned date."""
    return F.lit(pinned) if pinned is not None else F.current_date()
