"""Daily loan-movement ledger and its companion reports, built on Spark DataFrames.

The library reads four Parquet tables (payment receipts, account movements, the
daily account-master snapshot and a code-to-description catalog) and books them
into one ledger table per business date, plus quality, reconciliation and
analytics reports over the same inputs.

Layout:

* ``loanbook.functions``  Column expressions (ids, currency, labels, audit stamps).
* ``loanbook.sources``    Parquet reads with declared schemas, day scans, writes.
* ``loanbook.operators``  DataFrame -> DataFrame steps (components, joins, reports).
* ``loanbook.plans``      Runnable jobs taking ``(spark, folder)`` and returning a DataFrame.
* ``loanbook.streaming``  Structured Streaming versions of the ledger and its totals.
"""

from loanbook.config import LedgerConfig

__all__ = ["LedgerConfig"]
