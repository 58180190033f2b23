"""Reports on the money that loan payments bring in: cancelled payments and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig, as_date
from loanbook.operators.reversals import matched_reversals
from loanbook.plans.ledger.booking import receipt_totals
from loanbook.session import stored
from loanbook.sources.parquet import LedgerInputs

CURRENCY = "g_detail_loan_currency_id"
DATE = "gf_operation_date"
DAYS_AHEAD = 7


def capital_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Every reversal of capital in the receipts with the date of the payment it cancels."""
    return matched_reversals(LedgerInputs.read(spark, folder).receipts)


def cash_in_forecast(spark: SparkSession, folder: str, last_day="2022-06-23") -> DataFrame:
    """Expected and actual receipts per currency on each of the seven days after ``last_day``.

    A day is expected to bring the median of the same weekday in the past, days without payments included: weekends
    are quiet, and a few payments are a million times the usual. Weekdays without a past take the median of all days.
    Only the daily sums per currency, a calendar-sized table, go through the forecast.
    """
    inputs, last = LedgerInputs.read(spark, folder), F.lit(as_date(last_day))
    totals = receipt_totals(inputs.receipts, inputs.accounts, LedgerConfig()).groupBy(DATE, CURRENCY).agg(F.sum("total_amount").alias("amount"))
    totals = stored(totals, "daily_receipts")
    past = totals.where(F.col(DATE) <= last)
    first = past.agg(F.min(DATE)).first()[0]
    currencies = past.select(CURRENCY).distinct()

    def on_days(first_day, last_day) -> DataFrame:
        """The daily sums of each currency, 0 on days without lines."""
        days = currencies.select(F.col(CURRENCY).alias("_currency"), F.explode(F.sequence(first_day, last_day)).alias("_day"))
        same = F.col("_currency").eqNullSafe(F.col(CURRENCY)) & (F.col("_day") == F.col(DATE))
        return days.join(totals, same, "left").select(F.col("_currency").alias(CURRENCY), F.col("_day").alias(DATE), F.coalesce("amount", F.lit(0)).alias("amount"))

    history = on_days(F.coalesce(F.lit(first).cast("date"), last), last).groupBy(F.col(CURRENCY).alias("_currency")).agg(
        F.median("amount").alias("_usual"), *(F.median(F.when(F.weekday(DATE) == day, F.col("amount"))).alias(f"_weekday_{day}") for day in range(7))
    )
    weekday = F.get(F.array(*(f"_weekday_{day}" for day in range(7))), F.weekday(DATE))
    ahead = on_days(F.date_add(last, 1), F.date_add(last, DAYS_AHEAD)).join(history, F.col(CURRENCY).eqNullSafe(F.col("_currency")))
    return ahead.select(CURRENCY, DATE, F.coalesce(weekday, "_usual").cast("double").alias("forecast_amount"), F.col("amount").cast("decimal(31,2)").alias("actual_amount"))
