"""Currency codes as the ledger reports them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.config import CURRENCY_ALIASES


def normalize_currency(code: Column | str = "currency_id", aliases: dict[str, str] | None = None) -> Column:
    """Trim spaces (U+0020 only) and replace legacy codes by their current code.

    Matching is case-sensitive: ``'mxp'`` stays ``'mxp'``; a tab is not trimmed;
    an all-space code becomes ``''``; null stays null.
    """
    aliases = CURRENCY_ALIASES if aliases is None else aliases
    trimmed = F.trim(F.col(code) if isinstance(code, str) else code)
    result = trimmed
    for legacy, current in aliases.items():
        result = F.when(trimmed == F.lit(legacy), F.lit(current)).otherwise(result)
    return result
