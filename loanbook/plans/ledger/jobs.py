"""Ledger jobs over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.config import LedgerConfig
from loanbook.plans.ledger.booking import (
    loan_ledger_all_dates,
    loan_ledger_day,
    movement_ledger_day,
    receipt_ledger_day,
)
from loanbook.sources.parquet import LedgerInputs


def _config(business_date, cutoff_date) -> LedgerConfig:
    return LedgerConfig(business_date=business_date, cutoff_date=cutoff_date)


def loan_ledger(spark: SparkSession, folder: str, business_date="2022-06-15", cutoff_date=None) -> DataFrame:
    """The daily loan-movement ledger of one business date (14 columns)."""
    return loan_ledger_day(LedgerInputs.read(spark, folder), _config(business_date, cutoff_date))


def receipt_ledger(spark: SparkSession, folder: str, business_date="2022-06-15", cutoff_date=None) -> DataFrame:
    """Receipt half of the ledger: up to six positive component lines per receipt."""
    return receipt_ledger_day(LedgerInputs.read(spark, folder), _config(business_date, cutoff_date))


def movement_ledger(spark: SparkSession, folder: str, business_date="2022-06-15", cutoff_date=None) -> DataFrame:
    """Movement half of the ledger: catalog-labelled movements with their currency set."""
    return movement_ledger_day(LedgerInputs.read(spark, folder), _config(business_date, cutoff_date))


def ledger_union(spark: SparkSession, folder: str, business_date="2022-06-15", cutoff_date=None) -> DataFrame:
    """Receipt half appended to movement half by column name, every row kept."""
    inputs = LedgerInputs.read(spark, folder)
    cfg = _config(business_date, cutoff_date)
    return receipt_ledger_day(inputs, cfg).unionByName(movement_ledger_day(inputs, cfg))


def ledger_all_dates(spark: SparkSession, folder: str, cutoff_date=None) -> DataFrame:
    """The ledger of every business date in the inputs, each against its own snapshot."""
    return loan_ledger_all_dates(LedgerInputs.read(spark, folder), LedgerConfig(cutoff_date=cutoff_date))
