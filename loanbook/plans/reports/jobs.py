"""Report jobs over an input folder. Whole-table reports cover every business date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.config import LedgerConfig
from loanbook.operators import anomalies, approx, reporting
from loanbook.operators.components import component_lines, component_states
from loanbook.plans.ledger.booking import labelled_movements, ledger_totals_all_dates, receipt_totals
from loanbook.sources.parquet import LedgerInputs, read_table


def _lines(spark, folder) -> DataFrame:
    return component_lines(read_table(spark, folder, "receipts"))


def ledger_daily_totals(spark: SparkSession, folder: str, cutoff_date=None) -> DataFrame:
    """Line count and amount per (date, loan type, currency) of the ledger of every date.

    Equal to grouping the booked ledger, but each half is summed per account
    (receipts) or per id (movements) before its currency join, so the joins
    move partial totals instead of lines.
    """
    return ledger_totals_all_dates(LedgerInputs.read(spark, folder), LedgerConfig(cutoff_date=cutoff_date))


def ledger_branch_currency_totals(spark: SparkSession, folder: str, cutoff_date=None) -> DataFrame:
    """Ledger line count and amount per branch office, date, loan type and currency, every date.

    The ledger itself carries no branch column; each line is counted under the
    branch of the receipt or movement it was booked from, so every office can
    reconcile its own books. Summed per account or id before the currency
    joins, as the daily totals are.
    """
    totals = ledger_totals_all_dates(
        LedgerInputs.read(spark, folder), LedgerConfig(cutoff_date=cutoff_date), by_branch=True
    )
    return totals.select(
        "contract_entity_branch_id", "gf_operation_date", "g_detail_loan_type", "g_detail_loan_currency_id",
        "line_count", "total_amount",
    )


def ledger_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and component: each day's receipt amount and the total so far."""
    return reporting.running_totals(_lines(spark, folder))


def ledger_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and currency: the six receipt component totals side by side."""
    totals = receipt_totals(read_table(spark, folder, "receipts"), read_table(spark, folder, "accounts"), LedgerConfig())
    return reporting.type_pivot(totals.withColumnRenamed("total_amount", "gf_detail_loan_amount"))


def branch_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and date: receipts, distinct paying accounts and capital received."""
    return reporting.branch_daily_summary(read_table(spark, folder, "receipts"))


def branch_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and date: capital received next to the previous calendar day's."""
    return reporting.branch_day_over_day(read_table(spark, folder, "receipts"))


def top_accounts_by_amount(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts that paid most over all receipt components."""
    return reporting.top_accounts(_lines(spark, folder), k)


def account_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts of each business date ranked by the receipt amount they paid that day."""
    return reporting.account_daily_rank(_lines(spark, folder))


def operator_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and movements booked per audit user and business date."""
    return reporting.operator_activity(read_table(spark, folder, "receipts"), read_table(spark, folder, "movements"))


def movement_concept_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each catalog label among the labelled movements of every date."""
    labelled = labelled_movements(
        read_table(spark, folder, "movements"), read_table(spark, folder, "catalog_values"), LedgerConfig()
    )
    return reporting.concept_mix(labelled)


def component_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and component: receipts booked, dropped for a null term, dropped as not positive."""
    return reporting.drop_report(component_states(read_table(spark, folder, "receipts")))


def approx_distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct paying accounts per business date (about 1% standard error)."""
    return approx.approx_distinct_accounts(read_table(spark, folder, "receipts"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booked amounts per component."""
    return approx.amount_quantiles(_lines(spark, folder))


def audit_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distribution of stamp lag after the start of the transaction date, per table."""
    lags = approx.audit_lags(read_table(spark, folder, "receipts"), "receipts").unionByName(
        approx.audit_lags(read_table(spark, folder, "movements"), "movements")
    )
    return approx.lag_quantiles(lags)


def amount_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt component and movement scored against its account's typical amount."""
    observations = anomalies.amount_observations(read_table(spark, folder, "receipts"), read_table(spark, folder, "movements"))
    return anomalies.score_amounts(observations)
