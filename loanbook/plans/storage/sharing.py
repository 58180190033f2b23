"""A copy of the inputs that can be shared: branches, accounts and users appear under pseudonyms."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.pseudonyms import pseudonym
from loanbook.session import work_folder
from loanbook.sources.parquet import read_table, table_path

#: Characters of a branch code that movement ids take in.
BRANCH_LENGTH = 13
#: What the private columns of each table hold.
PRIVATE_COLUMNS = {
    "receipts": {"contract_entity_branch_id": "branch", "associated_contract_account_id": "account", "user_audit_id": "user"},
    "movements": {"contract_entity_branch_id": "branch", "associated_contract_account_id": "account", "user_audit_id": "user"},
    "accounts": {"concatenated_entity_branch_id": "branch", "account_id": "account"},
}


def shareable_inputs(spark: SparkSession, folder: str, secret: str | None = None, output_folder: str | None = None) -> DataFrame:
    """Write receipts, movements and accounts with pseudonyms in their private columns; return the receipts written.

    A branch, account or user has one pseudonym in all tables, so the copies still join and book a ledger. The same
    ``secret`` gives the same pseudonyms in every run; without one, a random secret is used once and forgotten. The
    secret and any mapping stay out of the output, but a key made from the secret is part of the query plan: keep
    Spark's event logs private. One pass over each table, nothing is shuffled.
    """
    secret = secret or secrets.token_hex(32)
    out = (output_folder or work_folder(spark, "shareable_inputs")).rstrip("/")
    for table, private in PRIVATE_COLUMNS.items():
        hidden = {
            column: pseudonym(column, kind, secret, BRANCH_LENGTH if kind == "branch" else 32) for column, kind in private.items()
        }
        read_table(spark, folder, table).withColumns(hidden).write.mode("overwrite").parquet(table_path(out, table))
    return read_table(spark, out, "receipts")
