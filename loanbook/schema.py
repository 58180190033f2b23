"""Declared schemas of the four inputs and of the ledger they produce."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(17, 2)
LEDGER_AMOUNT = T.DecimalType(21, 2)

RECEIPT_AMOUNT_COLUMNS = (
    "movement_capital_amount",
    "movement_interest_amount",
    "tax_over_interest_amount",
    "vat_commission_amount",
    "vat_email_expenses_amount",
    "vat_other_expenses_amount",
    "vat_life_damage_insrnc_amount",
    "overdue_capital_interest_amount",
    "movement_commissions_amount",
    "mail_expenses_amount",
    "other_expenses_amount",
    "insurance_expense_life_amount",
    "damage_insurance_expns_amount",
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RECEIPTS_SCHEMA = _struct(
    [
        ("contract_entity_branch_id", T.StringType()),
        ("associated_contract_account_id", T.StringType()),
        ("gl_account_date", T.DateType()),
        ("movement_sequence_id", T.StringType()),
        ("user_audit_id", T.StringType()),
        ("settlement_date", T.DateType()),
        ("movement_capital_amount", AMOUNT),
        ("transaction_date", T.DateType()),
        ("movement_interest_amount", AMOUNT),
        ("tax_over_interest_amount", AMOUNT),
        ("vat_commission_amount", AMOUNT),
        ("vat_email_expenses_amount", AMOUNT),
        ("vat_other_expenses_amount", AMOUNT),
        ("vat_life_damage_insrnc_amount", AMOUNT),
        ("overdue_capital_interest_amount", AMOUNT),
        ("movement_commissions_amount", AMOUNT),
        ("mail_expenses_amount", AMOUNT),
        ("other_expenses_amount", AMOUNT),
        ("insurance_expense_life_amount", AMOUNT),
        ("damage_insurance_expns_amount", AMOUNT),
    ]
)

MOVEMENTS_SCHEMA = _struct(
    [
        ("contract_entity_branch_id", T.StringType()),
        ("associated_contract_account_id", T.StringType()),
        ("gl_account_date", T.DateType()),
        ("movement_sequence_id", T.StringType()),
        ("concept_id", T.StringType()),
        ("transaction_date", T.DateType()),
        ("user_audit_id", T.StringType()),
        ("movement_amount", AMOUNT),
    ]
)

ACCOUNTS_SCHEMA = _struct(
    [
        ("concatenated_entity_branch_id", T.StringType()),
        ("account_id", T.StringType()),
        ("currency_id", T.StringType()),
        ("information_date", T.DateType()),
    ]
)

CATALOG_SCHEMA = _struct(
    [
        ("g_catalog_id", T.StringType()),
        ("gf_frequency_type", T.StringType()),
        ("gf_catalog_val_id", T.StringType()),
        ("gf_catlg_field_value_es_desc", T.StringType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "receipts": RECEIPTS_SCHEMA,
    "movements": MOVEMENTS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "catalog_values": CATALOG_SCHEMA,
}

LEDGER_SCHEMA = _struct(
    [
        ("g_movement_id", T.StringType()),
        ("g_detail_loan_type", T.StringType()),
        ("g_account_ref_move_id", T.StringType()),
        ("g_banking_operation_id", T.StringType()),
        ("gf_local_account_contract_id", T.StringType()),
        ("gf_detail_loan_amount", LEDGER_AMOUNT),
        ("g_detail_loan_currency_id", T.StringType()),
        ("gf_operation_date", T.DateType()),
        ("gf_opern_audit_insert_date", T.TimestampType()),
        ("gf_operational_audit_date", T.TimestampType()),
        ("gf_audit_operuser_id", T.StringType()),
        ("gf_user_audit_id", T.StringType()),
        ("gf_audit_date", T.TimestampType()),
        ("gf_cutoff_date", T.DateType()),
    ]
)

LEDGER_COLUMNS: tuple[str, ...] = tuple(f.name for f in LEDGER_SCHEMA.fields)

# Ledger columns the sources never fill; they are carried as typed string nulls.
PLACEHOLDER_COLUMNS: tuple[str, ...] = (
    "g_account_ref_move_id",
    "g_banking_operation_id",
    "gf_local_account_contract_id",
    "gf_user_audit_id",
)

# Columns of one receipt component line, before currency and audit stamps.
COMPONENT_LINE_COLUMNS: tuple[str, ...] = (
    "g_movement_id",
    "g_detail_loan_type",
    "g_account_ref_move_id",
    "gf_detail_loan_amount",
    "gf_operation_date",
    "contract_entity_branch_id",
    "associated_contract_account_id",
    "movement_sequence_id",
    "user_audit_id",
)

# Columns of a catalog-labelled movement, before currency and audit stamps.
LABELLED_MOVEMENT_COLUMNS: tuple[str, ...] = (
    "g_movement_id",
    "g_detail_loan_type",
    "concept_id",
    "contract_entity_branch_id",
    "associated_contract_account_id",
    "gf_detail_loan_amount",
    "gf_operation_date",
    "movement_sequence_id",
    "gf_audit_operuser_id",
)
