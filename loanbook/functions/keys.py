"""Movement ids of the ledger.

An id is the concatenation, with no separator, of a country prefix, the
entity (first four characters of the branch code), a source code, the office
(the next nine characters), the account, the accounting date, the audit
sequence text and one source-specific last part. ``concat`` is used on purpose:
any null part makes the whole id null, and the row is kept with a null id.
The parts have variable width, so different accounts can produce one id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ledger_key(prefix: str, code: str, last_part: Column) -> Column:
    branch = F.col("contract_entity_branch_id")
    return F.concat(
        F.lit(prefix),
        F.substring(branch, 1, 4),
        F.lit(code),
        # substring(s, 5, 9): nine characters from the fifth, '' when s is shorter.
        F.substring(branch, 5, 9),
        F.col("associated_contract_account_id"),
        F.col("gl_account_date").cast("string"),
        F.col("movement_sequence_id"),
        last_part,
    )


def receipt_key(prefix: str = "MX", code: str = "14") -> Column:
    """Id of a receipt line; the settlement date is its last part."""
    return _ledger_key(prefix, code, F.col("settlement_date").cast("string"))


def movement_key(prefix: str = "MX", code: str = "54") -> Column:
    """Id of an account movement; the concept code is its last part."""
    return _ledger_key(prefix, code, F.col("concept_id"))
