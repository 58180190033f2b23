"""Column expressions shared by every job: ids, currency, catalog labels, audit stamps."""

from loanbook.functions.audit import STAMP_SHAPE, audit_timestamp
from loanbook.functions.catalog import catalog_label, concept_code
from loanbook.functions.currency import normalize_currency
from loanbook.functions.cutoff import cutoff_date
from loanbook.functions.keys import movement_key, receipt_key

__all__ = [
    "STAMP_SHAPE",
    "audit_timestamp",
    "catalog_label",
    "concept_code",
    "cutoff_date",
    "movement_key",
    "normalize_currency",
    "receipt_key",
]
