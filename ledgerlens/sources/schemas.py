"""Declared schemas of the operational tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

MONEY = DecimalType(15, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCH_OFFICE = _s(
    ("branch_id", IntegerType()), ("bank_id", IntegerType()), ("branch_name", StringType()),
    ("ifsc_code", StringType()), ("city", StringType()), ("state", StringType()),
    ("created_at", TimestampType()),
)

STAFF = _s(
    ("employee_id", StringType()), ("branch_id", IntegerType()), ("name", StringType()),
    ("role", StringType()), ("salary", DecimalType(12, 2)), ("joining_date", DateType()),
    ("email", StringType()), ("is_active", IntegerType()),
)

ACCOUNT_HOLDER = _s(
    ("customer_id", StringType()), ("branch_id", IntegerType()), ("full_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("address", StringType()),
    ("city", StringType()), ("dob", DateType()), ("pan_number", StringType()),
    ("risk_score", DecimalType(5, 2)), ("is_flagged", IntegerType()), ("created_at", TimestampType()),
)

BANK_ACCOUNT = _s(
    ("account_no", LongType()), ("customer_id", StringType()), ("branch_id", IntegerType()),
    ("account_type", StringType()), ("balance", MONEY), ("daily_limit", MONEY),
    ("status", StringType()), ("created_at", TimestampType()),
)

TXN_LOG = _s(
    ("transaction_id", LongType()), ("from_account_no", LongType()), ("to_account_no", LongType()),
    ("amount", MONEY), ("transaction_type", StringType()), ("transaction_status", StringType()),
    ("transaction_timestamp", TimestampType()), ("remarks", StringType()),
    ("is_aml_reviewed", IntegerType()),
)

AML_ALERT = _s(
    ("alert_no", LongType()), ("transaction_id", LongType()), ("customer_id", StringType()),
    ("alert_type", StringType()), ("severity", StringType()), ("description", StringType()),
    ("status", StringType()), ("assigned_to", StringType()), ("alert_timestamp", TimestampType()),
    ("resolved_at", TimestampType()),
)

ALERT_TRIAGE = _s(
    ("triage_id", LongType()), ("alert_no", LongType()), ("new_status", StringType()),
    ("employee_id", StringType()), ("changed_at", TimestampType()),
)

WATCHLIST = _s(
    ("blacklist_id", LongType()), ("entity_type", StringType()), ("entity_value", StringType()),
    ("reason", StringType()), ("added_by", StringType()), ("added_at", TimestampType()),
)

BEHAVIOR_PROFILE = _s(
    ("profile_id", LongType()), ("customer_id", StringType()), ("window_start", DateType()),
    ("window_end", DateType()), ("avg_txn_amount", MONEY), ("avg_daily_txn_count", DecimalType(8, 2)),
    ("avg_monthly_outflow", MONEY), ("stddev_txn_amount", MONEY),
    ("total_unique_payees", IntegerType()), ("updated_at", TimestampType()),
)

AUDIT_TRAIL = _s(
    ("log_id", LongType()), ("table_name", StringType()), ("operation", StringType()),
    ("record_id", StringType()), ("changed_by", StringType()), ("old_values", StringType()),
    ("new_values", StringType()), ("logged_at", TimestampType()),
)

TRANSFER_REQUEST = _s(
    ("request_id", LongType()), ("customer_id", StringType()), ("from_account_no", LongType()),
    ("to_account_no", LongType()), ("amount", MONEY), ("transaction_type", StringType()),
    ("remarks", StringType()), ("requested_at", TimestampType()),
)

MANAGER_REQUEST = _s(
    ("request_id", LongType()), ("action", StringType()), ("employee_id", StringType()),
    ("customer_id", StringType()), ("account_no", StringType()), ("account_type", StringType()),
    ("opening_deposit", MONEY), ("daily_limit", MONEY), ("full_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("pan_number", StringType()),
    ("dob", DateType()), ("city", StringType()), ("address", StringType()),
    ("requested_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "branch_office": BRANCH_OFFICE,
    "staff": STAFF,
    "account_holder": ACCOUNT_HOLDER,
    "bank_account": BANK_ACCOUNT,
    "txn_log": TXN_LOG,
    "aml_alert": AML_ALERT,
    "alert_triage": ALERT_TRIAGE,
    "watchlist": WATCHLIST,
    "behavior_profile": BEHAVIOR_PROFILE,
    "audit_trail": AUDIT_TRAIL,
    "transfer_request": TRANSFER_REQUEST,
    "manager_request": MANAGER_REQUEST,
}
