"""Parquet reads with declared schemas, business-day scans and ledger writes."""

from loanbook.sources.parquet import (
    LedgerInputs,
    read_table,
    scan_accounts,
    scan_catalog,
    scan_movements,
    scan_receipts,
    stream_path,
)
from loanbook.sources.sinks import legacy_parquet_session, write_date_partition, write_legacy_parquet

__all__ = [
    "LedgerInputs",
    "legacy_parquet_session",
    "read_table",
    "scan_accounts",
    "scan_catalog",
    "scan_movements",
    "scan_receipts",
    "stream_path",
    "write_date_partition",
    "write_legacy_parquet",
]
