"""Data-quality checks from the declared constraints of the operational tables.

Each check family makes one aggregate pass per table (all columns of a table
in the same ``agg``) and unpivots the counts into report rows
``table_name, check_name, column_name, violations``.  Raw tables are checked,
so redelivered copies count.  Foreign keys are anti-joins against the
distinct target keys.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import TXN_STATUSES, TXN_TYPES
from ..operators.tables import overwrite_table
from ..session import default_output
from ..sources.schemas import SCHEMAS
from ..sources.tables import Bank

# Declared domains (exact stored text).
STAFF_ROLES = ["BRANCH_MANAGER", "TELLER", "LOAN_OFFICER", "COMPLIANCE_OFFICER", "IT_ADMIN", "AML_ANALYST"]
ACCOUNT_TYPES = ["SAVINGS", "CURRENT", "FIXED_DEPOSIT", "LOAN"]
ACCOUNT_STATUSES = ["ACTIVE", "FROZEN", "CLOSED", "SUSPENDED"]
ALERT_TYPES = ["LARGE_TRANSACTION", "STRUCTURING", "RAPID_MOVEMENT", "VELOCITY_SPIKE", "DORMANT_ACTIVATED",
               "ROUND_TRIPPING", "BLACKLIST_MATCH"]
SEVERITIES = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
ALERT_STATUSES = ["OPEN", "UNDER_REVIEW", "RESOLVED", "FALSE_POSITIVE"]
PAN_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"
ACCOUNT_NO_PATTERN = r"^[0-9]{12}$"

NOT_NULL = {
    "account_holder": [f.name for f in SCHEMAS["account_holder"].fields],
    "bank_account": [f.name for f in SCHEMAS["bank_account"].fields],
    "txn_log": ["transaction_id", "amount", "transaction_type", "transaction_status", "transaction_timestamp",
                "is_aml_reviewed"],
    "aml_alert": ["alert_no", "customer_id", "alert_type", "severity", "description", "status", "alert_timestamp"],
}

# (table, check, column, predicate that a non-null value must satisfy); predicates are built on use.
DOMAIN_CHECKS: list[tuple[str, str, str, Callable[[], Column]]] = [
    ("staff", "DOMAIN", "role", lambda: F.col("role").isin(*STAFF_ROLES)),
    ("bank_account", "DOMAIN", "account_type", lambda: F.col("account_type").isin(*ACCOUNT_TYPES)),
    ("bank_account", "DOMAIN", "status", lambda: F.col("status").isin(*ACCOUNT_STATUSES)),
    ("txn_log", "DOMAIN", "transaction_type", lambda: F.col("transaction_type").isin(*TXN_TYPES)),
    ("txn_log", "DOMAIN", "transaction_status", lambda: F.col("transaction_status").isin(*TXN_STATUSES)),
    ("aml_alert", "DOMAIN", "alert_type", lambda: F.col("alert_type").isin(*ALERT_TYPES)),
    ("aml_alert", "DOMAIN", "severity", lambda: F.col("severity").isin(*SEVERITIES)),
    ("aml_alert", "DOMAIN", "status", lambda: F.col("status").isin(*ALERT_STATUSES)),
    ("account_holder", "RANGE", "risk_score", lambda: F.col("risk_score").between(0, 100)),
    ("bank_account", "RANGE", "balance", lambda: F.col("balance") >= 0),
    ("txn_log", "RANGE", "amount", lambda: F.col("amount") > 0),
    ("staff", "RANGE", "salary", lambda: F.col("salary") >= 0),
    ("account_holder", "FORMAT", "pan_number", lambda: F.col("pan_number").rlike(PAN_PATTERN)),
    ("bank_account", "FORMAT", "account_no", lambda: F.col("account_no").cast("string").rlike(ACCOUNT_NO_PATTERN)),
]

UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("branch_office", ["branch_id"]), ("branch_office", ["ifsc_code"]),
    ("staff", ["employee_id"]), ("staff", ["email"]),
    ("account_holder", ["customer_id"]), ("account_holder", ["email"]), ("account_holder", ["pan_number"]),
    ("bank_account", ["account_no"]), ("txn_log", ["transaction_id"]),
    ("behavior_profile", ["customer_id", "window_start"]), ("watchlist", ["entity_type", "entity_value"]),
]

FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("account_holder", "branch_id", "branch_office", "branch_id"),
    ("bank_account", "branch_id", "branch_office", "branch_id"),
    ("staff", "branch_id", "branch_office", "branch_id"),
    ("bank_account", "customer_id", "account_holder", "customer_id"),
    ("aml_alert", "customer_id", "account_holder", "customer_id"),
    ("txn_log", "from_account_no", "bank_account", "account_no"),
    ("txn_log", "to_account_no", "bank_account", "account_no"),
    ("aml_alert", "transaction_id", "txn_log", "transaction_id"),
    ("aml_alert", "assigned_to", "staff", "employee_id"),
]

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "violations"]


def _unpivot(counts: DataFrame, table: str, check: str, names: list[str]) -> DataFrame:
    """One aggregate row of counts (columns c0..cn) into report rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, n in enumerate(names)]))
    return counts.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "r.column_name", "r.violations")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in columns declared not null."""
    frames = []
    for table, cols in NOT_NULL.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        frames.append(_unpivot(counts, table, "NOT_NULL", cols))
    return _union(frames)


def domain_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values outside declared domains, ranges and formats."""
    frames = []
    by_table: dict[str, list[tuple[str, str, Column]]] = {}
    for table, check, col, ok in DOMAIN_CHECKS:
        by_table.setdefault(table, []).append((check, col, ok()))
    for table, checks in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(col).isNotNull() & ~ok).alias(f"c{i}")
                                     for i, (_, col, ok) in enumerate(checks)])
        rows = F.explode(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("violations"))
            for i, (check, col, _) in enumerate(checks)]))
        frames.append(counts.select(rows.alias("r")).select(F.lit(table).alias("table_name"), "r.*"))
    return _union(frames)


def unique_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeats of declared keys: non-null rows minus distinct non-null key values."""
    frames = []
    for table, cols in UNIQUE_KEYS:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        counts = tables[table].filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        frames.append(counts.select(F.lit(table).alias("table_name"), F.lit("UNIQUE").alias("check_name"),
                                    F.lit(",".join(cols)).alias("column_name"), "violations"))
    return _union(frames)


def foreign_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """References (non-null values, copies included) to rows that do not exist."""
    frames = []
    for table, col, target, key in FOREIGN_KEYS:
        keys = tables[target].select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).dropDuplicates()
        refs = tables[table].select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull())
        missing = refs.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
        frames.append(missing.select(F.lit(table).alias("table_name"), F.lit("FOREIGN_KEY").alias("check_name"),
                                     F.lit(col).alias("column_name"), "violations"))
    return _union(frames)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared constraints in one report."""
    return _union([not_null_checks(tables), domain_checks(tables), unique_key_checks(tables),
                   foreign_key_checks(tables)]).select(*REPORT_COLUMNS)


def _tables(spark, base_dir: str) -> dict[str, DataFrame]:
    b = Bank(spark, base_dir)
    return {name: b.table(name) for name in SCHEMAS}


def run_dq_not_null(spark, base_dir: str) -> DataFrame:
    return not_null_checks(_tables(spark, base_dir))


def run_dq_domain(spark, base_dir: str) -> DataFrame:
    return domain_checks(_tables(spark, base_dir))


def run_dq_unique_keys(spark, base_dir: str) -> DataFrame:
    return unique_key_checks(_tables(spark, base_dir))


def run_dq_foreign_keys(spark, base_dir: str) -> DataFrame:
    return foreign_key_checks(_tables(spark, base_dir))


def run_dq_report(spark, base_dir: str, table: str | None = None) -> DataFrame:
    """Compute the report and write it as a table."""
    report = quality_report(_tables(spark, base_dir))
    table = table or default_output(spark, "dq_report", base_dir)
    overwrite_table(report, table)
    return spark.read.parquet(table)
