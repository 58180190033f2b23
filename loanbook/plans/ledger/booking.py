"""Booking receipts and movements into ledger lines.

The functions take whole input frames and key every step by business date, so
the same plan books one day (after the day scans) or every day at once (for a
backfill or a stream): a line only ever meets the account snapshot of its own
``gf_operation_date``.

Plan shape, per half:

* receipts: one scan -> project id, stamp and six sums -> left join to the
  snapshot -> ``Expand`` (unpivot) -> filter > 0 -> project. No shuffle besides the join's, which moves one row per
  receipt rather than one per line.
* movements: one scan -> broadcast join to the catalog (size-checked by the
  planner) -> left join of the distinct (date, id, account) keys to the
  snapshot -> distinct currency sets -> left join back by (date, id) ->
  project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import LedgerConfig, as_date
from loanbook.functions import audit_timestamp
from loanbook.operators.catalog import label_movements
from loanbook.operators.components import component_sums, unpivot_components
from loanbook.operators.conform import conform_ledger
from loanbook.operators.currency import CURRENCY, attach_currency, attach_movement_currency, movement_currency_sets
from loanbook.sources.parquet import LedgerInputs, scan_accounts, scan_movements, scan_receipts


def book_receipts(receipts: DataFrame, accounts: DataFrame, cfg: LedgerConfig, by_date: bool = False) -> DataFrame:
    """Receipt ledger lines for every date present in ``receipts``, those of one date together if ``by_date``."""
    # Receipts meet the snapshot before the reshape: the join probes (and, when
    # it shuffles, moves) one row per receipt instead of up to six lines, and
    # the stamp is parsed once per receipt.
    stamp = {"_audit_ts": audit_timestamp("movement_sequence_id", cfg.stamp_pattern)}
    if by_date:
        # Every receipt is moved here, so its id, longer than what it is made of, is built afterwards.
        dated = receipts.withColumn("gf_operation_date", F.col("transaction_date"))
        found = attach_currency(dated, accounts, by_date)
        with_currency = component_sums(found, cfg.key_prefix, cfg.receipt_code, per_receipt=stamp | {CURRENCY: F.col(CURRENCY)})
    else:
        wide = component_sums(receipts, cfg.key_prefix, cfg.receipt_code, per_receipt=stamp)
        with_currency = attach_currency(wide, accounts)
    return conform_ledger(
        unpivot_components(with_currency), user_column="user_audit_id", cutoff=cfg.cutoff, stamp_pattern=cfg.stamp_pattern
    )


def labelled_movements(movements: DataFrame, catalog: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return label_movements(
        movements,
        catalog,
        catalog_id=cfg.catalog_id,
        frequency=cfg.frequency,
        prefix=cfg.key_prefix,
        code=cfg.movement_code,
    )


def book_movements(movements: DataFrame, catalog: DataFrame, accounts: DataFrame, cfg: LedgerConfig,
                   by_date: bool = False) -> DataFrame:
    """Movement ledger lines for every date present in ``movements``, those of one date together if ``by_date``."""
    labelled = labelled_movements(movements, catalog, cfg)
    with_currency = attach_movement_currency(labelled, accounts, by_date)
    return conform_ledger(
        with_currency, user_column="gf_audit_operuser_id", cutoff=cfg.cutoff, stamp_pattern=cfg.stamp_pattern
    )


def day_accounts(accounts: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """The business date's snapshot, keeping the date column for the keyed joins."""
    return scan_accounts(accounts, cfg.day).withColumn("information_date", F.lit(cfg.day))


def receipt_ledger_day(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    return book_receipts(scan_receipts(inputs.receipts, cfg.day), day_accounts(inputs.accounts, cfg), cfg)


def movement_ledger_day(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    return book_movements(
        scan_movements(inputs.movements, cfg.day), inputs.catalog, day_accounts(inputs.accounts, cfg), cfg
    )


def loan_ledger_day(inputs: LedgerInputs, cfg: LedgerConfig) -> DataFrame:
    """The ledger of one business date: receipt lines then movement lines, all kept."""
    return receipt_ledger_day(inputs, cfg).unionByName(movement_ledger_day(inputs, cfg))


def loan_ledger_all_dates(inputs: LedgerInputs, cfg: LedgerConfig, dates: list | None = None,
                          by_date: bool = False) -> DataFrame:
    """The ledger of every business date, each date booked against its own snapshot.

    Equal to the union over dates D of :func:`loan_ledger_day` for D, computed as
    one plan instead of one job per date. ``dates`` restricts the run to some
    dates; the restriction is an ``IN`` list that reaches the Parquet scans.
    ``by_date`` gathers the rows of each date in a few tasks, by the move that
    their currency join needs anyway if ``GATHERED_JOIN_SETTINGS`` hold.
    """
    receipts, movements, accounts = inputs.receipts, inputs.movements, inputs.accounts
    if dates is not None:
        days = [as_date(d) for d in dates]
        receipts = receipts.where(F.col("transaction_date").isin(days))
        movements = movements.where(F.col("transaction_date").isin(days))
        accounts = accounts.where(F.col("information_date").isin(days))
    receipt_lines = book_receipts(receipts, accounts, cfg, by_date)
    return receipt_lines.unionByName(book_movements(movements, inputs.catalog, accounts, cfg, by_date))


TOTAL_KEYS = ["gf_operation_date", "g_detail_loan_type", "g_detail_loan_currency_id"]


def receipt_totals(receipts: DataFrame, accounts: DataFrame, cfg: LedgerConfig,
                   by_branch: bool = False) -> DataFrame:
    """Line count and amount of the receipt ledger per (date, type, currency).

    Receipts meet the snapshot before the reshape, so the join moves one row
    per receipt, once, and adaptive execution splits a busy account; each
    matching snapshot row repeats the lines, exactly as in the ledger itself.
    The sums take more room than the amounts they are made of, so they follow.
    """
    found = attach_currency(receipts.withColumn("gf_operation_date", F.col("transaction_date")), accounts)
    wide = component_sums(found, cfg.key_prefix, cfg.receipt_code, per_receipt={CURRENCY: F.col(CURRENCY)})
    with_currency = unpivot_components(wide)
    keys = [*TOTAL_KEYS, "contract_entity_branch_id"] if by_branch else TOTAL_KEYS
    return with_currency.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gf_detail_loan_amount").alias("total_amount")
    )


def movement_totals(movements: DataFrame, catalog: DataFrame, accounts: DataFrame, cfg: LedgerConfig,
                    by_branch: bool = False) -> DataFrame:
    """Line count and amount of the movement ledger per (date, type, currency).

    Few movements share an id, so summing them per id first would move them
    twice; they meet the per-id currency sets as they are, and adaptive
    execution splits an id that carries very many.
    """
    labelled = labelled_movements(movements, catalog, cfg)
    sets = movement_currency_sets(labelled, accounts)
    branch = ["contract_entity_branch_id"] if by_branch else []
    with_currency = labelled.join(sets, ["gf_operation_date", "g_movement_id"], "left")
    return with_currency.groupBy(*TOTAL_KEYS, *branch).agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("gf_detail_loan_amount").alias("total_amount")
    )


def ledger_totals_all_dates(inputs: LedgerInputs, cfg: LedgerConfig, by_branch: bool = False) -> DataFrame:
    """Line count and amount per (date, type, currency) of the ledger of every date.

    ``by_branch`` adds the branch code of the receipt or movement each line
    was booked from to the grouping.
    """
    keys = [*TOTAL_KEYS, "contract_entity_branch_id"] if by_branch else TOTAL_KEYS
    both = receipt_totals(inputs.receipts, inputs.accounts, cfg, by_branch).unionByName(
        movement_totals(inputs.movements, inputs.catalog, inputs.accounts, cfg, by_branch)
    )
    return both.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"), F.sum("total_amount").cast("decimal(31,2)").alias("total_amount")
    )
