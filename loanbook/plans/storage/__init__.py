"""Storing the ledger: daily partition writes, backfill and legacy Parquet."""
