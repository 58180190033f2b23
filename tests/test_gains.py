"""Lines gained by a new booking, against a plain count of copies."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from loanbook.operators.gains import gained_lines
from loanbook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

OLD, NEW = dt.date(2022, 6, 14), dt.date(2022, 6, 15)


def made_up_line(pick: random.Random) -> tuple:
    values = {
        "g_movement_id": pick.choice([None, "A", "B", "C"]),
        "g_detail_loan_type": pick.choice([None, "capital", "taxes", "x"]),
        # Texts that move between neighbouring columns make different lines.
        "g_account_ref_move_id": pick.choice([None, "x"]),
        "gf_detail_loan_amount": Decimal(pick.choice([1, 2])).quantize(Decimal("0.01")),
        "gf_operation_date": pick.choice([OLD, NEW]),
    }
    return tuple(values.get(name) for name in LEDGER_COLUMNS)


def test_gained_lines_equal_a_count_of_copies(spark):
    pick, date = random.Random(7), LEDGER_COLUMNS.index("gf_operation_date")
    for size in (0, 5, 60, 400):
        fresh = [made_up_line(pick) for _ in range(size)]
        # Some lines stay, some are lost, some were there in other numbers; the later date was never stored.
        before = [x for x in fresh + [made_up_line(pick) for _ in range(size // 4)] if x[date] == OLD and pick.random() < 0.9]
        found = gained_lines(spark.createDataFrame(fresh, LEDGER_SCHEMA), spark.createDataFrame(before, LEDGER_SCHEMA), [OLD])
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and {r[:-1]: r[-1] for r in rows} == dict(Counter(fresh) - Counter(before))
