"""Comparing Spark results with DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from loanbook.schema import INPUT_SCHEMAS, RECEIPT_AMOUNT_COLUMNS

INPUTS = ("receipts", "movements", "accounts", "catalog_values")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> Counter:
    return normalize_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> Counter:
    return normalize_rows(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(got.values())} duckdb={sum(want.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )


#: What made-up rows hold unless a test says otherwise.
DAY = dt.date(2022, 6, 15)
STAMP = "2022-06-15-10.20.30.999999"
BRANCH = "10010001"


def receipt_row(account, **overrides):
    row = {
        "contract_entity_branch_id": BRANCH, "associated_contract_account_id": account, "gl_account_date": DAY,
        "movement_sequence_id": STAMP, "user_audit_id": "U1", "settlement_date": DAY, "transaction_date": DAY,
    }
    row.update({c: decimal.Decimal("0.00") for c in RECEIPT_AMOUNT_COLUMNS})
    row.update(overrides)
    return tuple(row[f.name] for f in INPUT_SCHEMAS["receipts"].fields)


def movement_row(account, concept, amount, **overrides):
    row = {
        "contract_entity_branch_id": BRANCH, "associated_contract_account_id": account, "gl_account_date": DAY,
        "movement_sequence_id": STAMP, "concept_id": concept, "transaction_date": DAY, "user_audit_id": "U1",
        "movement_amount": amount and decimal.Decimal(amount),
    }
    row.update(overrides)
    return tuple(row[f.name] for f in INPUT_SCHEMAS["movements"].fields)
