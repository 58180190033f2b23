"""Run parameters of the ledger and the fixed business vocabulary it books with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Receipt components booked as ledger lines, in booking order: the ledger label
# and the receipt amount columns whose sum is that line's amount.
RECEIPT_COMPONENTS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("capital", ("movement_capital_amount",)),
    (
        "taxes",
        (
            "tax_over_interest_amount",
            "vat_commission_amount",
            "vat_email_expenses_amount",
            "vat_other_expenses_amount",
            "vat_life_damage_insrnc_amount",
        ),
    ),
    ("interest", ("movement_interest_amount", "overdue_capital_interest_amount")),
    ("FeePaid", ("movement_commissions_amount",)),
    ("Mail Exp", ("mail_expenses_amount",)),
    (
        "Gen Exp",
        ("other_expenses_amount", "insurance_expense_life_amount", "damage_insurance_expns_amount"),
    ),
)

COMPONENT_LABELS: tuple[str, ...] = tuple(label for label, _ in RECEIPT_COMPONENTS)

# Legacy currency codes still stored in the account master, and their current code.
CURRENCY_ALIASES: dict[str, str] = {"MXP": "MXN"}


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Accept ``'YYYY-MM-DD'`` text or a date; ``None`` stays ``None``."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class LedgerConfig:
    """Parameters of one ledger run.

    ``cutoff_date`` stamps every ledger line with the date of the run; left as
    ``None`` it is Spark's ``current_date()``, fixed once per query.
    """

    business_date: str | dt.date = "2022-06-15"
    cutoff_date: str | dt.date | None = None
    catalog_id: str = "C362"
    frequency: str = "D"
    stamp_pattern: str = "yyyy-MM-dd-HH.mm.ss.SSSSSS"
    key_prefix: str = "MX"
    receipt_code: str = "14"
    movement_code: str = "54"

    @property
    def day(self) -> dt.date:
        return as_date(self.business_date)

    @property
    def cutoff(self) -> dt.date | None:
        return as_date(self.cutoff_date)
