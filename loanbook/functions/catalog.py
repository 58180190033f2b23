"""Concept codes and loan-type labels derived from the catalog taxonomy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concept_code(value_id: Column | str = "gf_catalog_val_id") -> Column:
    """The two-character concept code movements carry: the value id's first two characters."""
    c = F.col(value_id) if isinstance(value_id, str) else value_id
    return F.substring(c, 1, 2)


def catalog_label(description: Column | str = "gf_catlg_field_value_es_desc") -> Column:
    """Loan-type label: the description with every ASCII digit removed, nothing else touched."""
    c = F.col(description) if isinstance(description, str) else description
    return F.regexp_replace(c, "[0-9]", "")
