"""Each step of the ledger run as a job of its own, for inspection and testing.

Day-scoped steps take ``business_date``; whole-table steps read every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook import functions as fx
from loanbook.config import LedgerConfig
from loanbook.operators.catalog import (
    catalog_codes,
    catalog_labels_clean,
    distinct_labels,
    label_preview,
)
from loanbook.operators.components import component_line, component_lines
from loanbook.operators.conform import add_placeholders
from loanbook.operators.conform import conform_ledger as conform
from loanbook.operators.conform import rename_to_ledger as rename_columns
from loanbook.operators.currency import (
    CURRENCY,
    attach_currency,
    attach_movement_currency,
    movement_currency_lookup,
)
from loanbook.plans.ledger.booking import day_accounts, labelled_movements, loan_ledger_day
from loanbook.schema import COMPONENT_LINE_COLUMNS, LABELLED_MOVEMENT_COLUMNS
from loanbook.sources import parquet as source
from loanbook.sources.parquet import LedgerInputs, read_table

DAY = "2022-06-15"


def scan_receipts(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Receipts booked on the business date, all 20 columns."""
    return source.scan_receipts(read_table(spark, folder, "receipts"), business_date)


def scan_movements(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Movements booked on the business date, all 8 columns."""
    return source.scan_movements(read_table(spark, folder, "movements"), business_date)


def scan_accounts(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The account snapshot of exactly the business date."""
    return source.scan_accounts(read_table(spark, folder, "accounts"), business_date)


def scan_catalog(spark: SparkSession, folder: str, catalog_id="C362", frequency="D") -> DataFrame:
    """Catalog entries of one catalog and frequency."""
    return source.scan_catalog(read_table(spark, folder, "catalog_values"), catalog_id, frequency)


def receipt_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt with its movement id."""
    return read_table(spark, folder, "receipts").select(
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "gl_account_date",
        "movement_sequence_id",
        "settlement_date",
        fx.receipt_key().alias("g_movement_id"),
    )


def movement_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every movement with its movement id."""
    return read_table(spark, folder, "movements").select(
        "contract_entity_branch_id",
        "associated_contract_account_id",
        "gl_account_date",
        "movement_sequence_id",
        "concept_id",
        fx.movement_key().alias("g_movement_id"),
    )


def normalize_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every account snapshot row with its normalized currency."""
    return read_table(spark, folder, "accounts").select(
        "concatenated_entity_branch_id",
        "account_id",
        "information_date",
        "currency_id",
        fx.normalize_currency("currency_id").alias(CURRENCY),
    )


def catalog_concept_code(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with the concept code movements use."""
    return catalog_codes(read_table(spark, folder, "catalog_values"))


def catalog_label_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with its loan-type label."""
    return catalog_labels_clean(read_table(spark, folder, "catalog_values"))


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct audit stamp text of receipts and movements, parsed."""
    stamps = (
        read_table(spark, folder, "receipts")
        .select("movement_sequence_id")
        .unionByName(read_table(spark, folder, "movements").select("movement_sequence_id"))
        .distinct()
    )
    return stamps.select("movement_sequence_id", fx.audit_timestamp("movement_sequence_id").alias("audit_ts"))


def _component(spark, folder, business_date, label) -> DataFrame:
    return component_line(source.scan_receipts(read_table(spark, folder, "receipts"), business_date), label)


def component_capital(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Capital lines of the day: capital repaid, when positive."""
    return _component(spark, folder, business_date, "capital")


def component_taxes(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Tax lines of the day: tax on interest plus four VAT amounts, when positive."""
    return _component(spark, folder, business_date, "taxes")


def component_interest(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Interest lines of the day: ordinary plus default interest, when positive."""
    return _component(spark, folder, business_date, "interest")


def component_fee_paid(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Fee lines of the day, when positive."""
    return _component(spark, folder, business_date, "FeePaid")


def component_mail_expenses(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Mailing-expense lines of the day, when positive."""
    return _component(spark, folder, business_date, "Mail Exp")


def component_general_expenses(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """General-expense lines of the day: other costs plus insurance, when positive."""
    return _component(spark, folder, business_date, "Gen Exp")


def receipt_components(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """All six component lines of the day's receipts, from one scan."""
    return component_lines(source.scan_receipts(read_table(spark, folder, "receipts"), business_date))


def receipt_components_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """All component lines of every receipt in the table."""
    return component_lines(read_table(spark, folder, "receipts"))


def null_placeholders(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The day's movements with the four never-filled ledger columns added as nulls."""
    return add_placeholders(scan_movements(spark, folder, business_date))


def rename_to_ledger(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The day's movements with amount, date and user under their ledger names."""
    return rename_columns(scan_movements(spark, folder, business_date))


def _day_inputs(spark, folder, business_date):
    cfg = LedgerConfig(business_date=business_date)
    accounts = day_accounts(read_table(spark, folder, "accounts"), cfg)
    return cfg, accounts


def receipt_currency_join(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The day's component lines with the currency of each matching snapshot row."""
    _, accounts = _day_inputs(spark, folder, business_date)
    lines = receipt_components(spark, folder, business_date)
    return attach_currency(lines, accounts).select(*COMPONENT_LINE_COLUMNS, CURRENCY)


def movement_catalog_join(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The day's movements paired with every loan-catalog entry of their concept code."""
    cfg = LedgerConfig(business_date=business_date)
    movements = scan_movements(spark, folder, business_date)
    return labelled_movements(movements, read_table(spark, folder, "catalog_values"), cfg)


def movement_currency_join(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """(id, currency) for every labelled movement of the day and matching snapshot row."""
    _, accounts = _day_inputs(spark, folder, business_date)
    labelled = movement_catalog_join(spark, folder, business_date)
    return movement_currency_lookup(labelled, accounts).select("g_movement_id", CURRENCY)


def distinct_movement_currency(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """Distinct (id, currency) pairs of the day's movement currency lookup."""
    return movement_currency_join(spark, folder, business_date).distinct()


def movement_currency_join_back(spark: SparkSession, folder: str, business_date=DAY) -> DataFrame:
    """The day's labelled movements joined back to the distinct (id, currency) pairs by id."""
    labelled = movement_catalog_join(spark, folder, business_date)
    pairs = distinct_movement_currency(spark, folder, business_date)
    return labelled.join(pairs, "g_movement_id", "left").select(*LABELLED_MOVEMENT_COLUMNS, CURRENCY)


def distinct_catalog_labels(spark: SparkSession, folder: str, catalog_id="C362", frequency="D") -> DataFrame:
    """Every distinct cleaned description of the loan catalog."""
    return distinct_labels(read_table(spark, folder, "catalog_values"), catalog_id, frequency)


def catalog_label_preview(spark: SparkSession, folder: str, limit: int = 55) -> DataFrame:
    """Up to ``limit`` distinct loan-catalog labels in code-point order, null first."""
    return label_preview(read_table(spark, folder, "catalog_values"), limit)


def conform_ledger(spark: SparkSession, folder: str, business_date=DAY, cutoff_date=None) -> DataFrame:
    """The day's labelled, currency-tagged movements projected onto the 14 ledger columns."""
    cfg = LedgerConfig(business_date=business_date, cutoff_date=cutoff_date)
    labelled = movement_catalog_join(spark, folder, business_date)
    with_currency = attach_movement_currency(labelled, day_accounts(read_table(spark, folder, "accounts"), cfg))
    return conform(with_currency, user_column="gf_audit_operuser_id", cutoff=cfg.cutoff, stamp_pattern=cfg.stamp_pattern)


def cutoff_date(spark: SparkSession, folder: str, business_date=DAY, cutoff=None) -> DataFrame:
    """Each ledger line of the business date with the cutoff date it is stamped with.

    The cutoff is the date of the run unless one is pinned, the same for every
    line of one run whatever its business date.
    """
    cfg = LedgerConfig(business_date=business_date, cutoff_date=cutoff)
    ledger = loan_ledger_day(LedgerInputs.read(spark, folder), cfg)
    return ledger.select("g_movement_id", "g_detail_loan_type", "gf_operation_date", "gf_cutoff_date")
