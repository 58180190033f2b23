"""Runnable jobs: each takes ``(spark, folder)`` plus keyword parameters and returns a DataFrame.

``folder`` holds the four inputs as ``receipts.parquet``, ``movements.parquet``,
``accounts.parquet`` and ``catalog_values.parquet`` (files or folders). Jobs
whose result can be stated in SQL ship that SQL beside their code, as
``<job name>.sql`` over views named like the inputs; tests run it in DuckDB
against the same files and compare.
"""
