"""Receipt components: each receipt split into up to six positive ledger lines.

A component's amount is the plain sum of its receipt columns, so one null term
makes it null and drops the line. Only sums above zero are booked; the test is
on the sum, not on each term (a waived default interest reduces the interest
line). All six sums are computed on one pass and reshaped wide-to-long with one
``unpivot`` (an ``Expand`` node), so the receipts are scanned once, not six
times as six filtered branches would be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.config import COMPONENT_LABELS, RECEIPT_COMPONENTS
from loanbook.functions import receipt_key
from loanbook.schema import COMPONENT_LINE_COLUMNS, LEDGER_AMOUNT

CARRIED = ("contract_entity_branch_id", "associated_contract_account_id", "movement_sequence_id", "user_audit_id")


def component_sum(label: str) -> Column:
    """The amount of component ``label`` for one receipt: the sum of its terms."""
    terms = dict(RECEIPT_COMPONENTS)[label]
    return reduce(lambda a, b: a + b, [F.col(t) for t in terms])


def component_line(receipts: DataFrame, label: str, prefix: str = "MX", code: str = "14") -> DataFrame:
    """Lines of one component: one per receipt whose component sum is above zero."""
    amount = component_sum(label)
    return receipts.where(amount > 0).select(
        receipt_key(prefix, code).alias("g_movement_id"),
        F.lit(label).alias("g_detail_loan_type"),
        F.lit(None).cast(T.StringType()).alias("g_account_ref_move_id"),
        amount.alias("gf_detail_loan_amount"),
        F.col("transaction_date").alias("gf_operation_date"),
        *CARRIED,
    )


def component_sums(
    receipts: DataFrame, prefix: str = "MX", code: str = "14", per_receipt: dict[str, Column] | None = None
) -> DataFrame:
    """One row per receipt: id, carried columns and the six component sums.

    Sums are widened to the ledger's decimal(21,2) so the six share one type.
    ``per_receipt`` adds columns computed once per receipt, before the reshape
    multiplies rows. Non-positive sums are dropped after the reshape; testing
    them here as well would compute every sum twice to save very few rows.
    """
    labels = list(COMPONENT_LABELS)
    extra = per_receipt or {}
    sums = [component_sum(label).cast(LEDGER_AMOUNT).alias(label) for label in labels]
    return receipts.select(
        receipt_key(prefix, code).alias("g_movement_id"),
        F.col("transaction_date").alias("gf_operation_date"),
        *CARRIED,
        *[column.alias(name) for name, column in extra.items()],
        *sums,
    )


def unpivot_components(wide: DataFrame) -> DataFrame:
    """Reshape the six sums into one line per positive sum (an ``Expand`` node, no shuffle)."""
    labels = list(COMPONENT_LABELS)
    ids = [c for c in wide.columns if c not in labels]
    long = wide.unpivot(ids, labels, "g_detail_loan_type", "gf_detail_loan_amount")
    kept = long.where(F.col("gf_detail_loan_amount") > 0)
    leading = ["g_movement_id", "g_detail_loan_type"]
    rest = [c for c in ids if c not in ("g_movement_id", "gf_operation_date")]
    return kept.select(
        *leading,
        F.lit(None).cast(T.StringType()).alias("g_account_ref_move_id"),
        "gf_detail_loan_amount",
        "gf_operation_date",
        *rest,
    )


def component_lines(
    receipts: DataFrame, prefix: str = "MX", code: str = "14", per_receipt: dict[str, Column] | None = None
) -> DataFrame:
    """All component lines of the given receipts (any dates), duplicates kept.

    Each receipt gives 0 to 6 lines, at most one per label, from one scan.
    """
    return unpivot_components(component_sums(receipts, prefix, code, per_receipt))


def component_states(receipts: DataFrame) -> DataFrame:
    """One row per receipt and component: the component's sum and whether it is booked.

    ``state`` is ``kept`` (sum > 0), ``null`` (some term null) or ``nonpositive``.
    """
    labels = [label for label, _ in RECEIPT_COMPONENTS]
    wide = receipts.select(
        "transaction_date",
        *[component_sum(label).cast(LEDGER_AMOUNT).alias(label) for label in labels],
    )
    long = wide.unpivot(["transaction_date"], labels, "g_detail_loan_type", "amount")
    state = (
        F.when(F.col("amount").isNull(), F.lit("null"))
        .when(F.col("amount") > 0, F.lit("kept"))
        .otherwise(F.lit("nonpositive"))
    )
    return long.withColumn("state", state)


__all__ = [
    "COMPONENT_LINE_COLUMNS",
    "component_line",
    "component_lines",
    "component_states",
    "component_sum",
    "component_sums",
    "unpivot_components",
]
