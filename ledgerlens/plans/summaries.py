"""Nightly aggregations: per-account daily summaries and 60-day customer behaviour profiles.

Both take their "today" as an explicit ``as_of`` date, so a run can be
repeated or backfilled for any day.  Day filters are written as half-open
timestamp ranges so Parquet row-group statistics prune the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round_half_up, utc_instant
from ..operators.tables import upsert
from ..session import checkpoint_dir, default_output
from ..sources.tables import Bank

PROFILE_WINDOW_DAYS = 60


def _day_range(day: dt.date, days: int = 1) -> Column:
    ts = F.col("transaction_timestamp")
    return (ts >= utc_instant(day)) & (ts < utc_instant(day + dt.timedelta(days=days)))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _summary_aggs():
    return [
        F.sum(F.when(F.col("from_account_no").isNotNull(), F.col("amount")).otherwise(0))
        .cast("decimal(25,2)").alias("total_debit"),
        F.sum(F.when(F.col("to_account_no").isNotNull(), F.col("amount")).otherwise(0))
        .cast("decimal(25,2)").alias("total_credit"),
        F.count(F.lit(1)).cast("bigint").alias("txn_count"),
        F.max("amount").cast("decimal(15,2)").alias("max_single_txn"),
        F.countDistinct("to_account_no").cast("bigint").alias("distinct_payees"),
    ]


def daily_summaries(txns: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per (account, day) summary of COMPLETED transactions; one day, or every day when ``day`` is None.

    A transaction belongs to its sender, or to its receiver when it has no
    sender; a transfer's amount counts in both debit and credit of the sender.
    """
    rows = txns.filter(F.col("transaction_status") == "COMPLETED")
    if day is not None:
        rows = rows.filter(_day_range(day))
    return (
        rows.withColumn("account_no", F.coalesce("from_account_no", "to_account_no"))
        .withColumn("summary_date", F.to_date("transaction_timestamp"))
        .groupBy("account_no", "summary_date")
        .agg(*_summary_aggs())
    )


def daily_summary_two_leg(txns: DataFrame, day: dt.date) -> DataFrame:
    """Per (account, day) summary where each account gets its own leg: debit when sending, credit when receiving."""
    rows = txns.filter((F.col("transaction_status") == "COMPLETED") & _day_range(day))
    legs = rows.select(
        "transaction_id", "amount", "to_account_no",
        F.explode(F.array(
            F.struct(F.col("from_account_no").alias("account_no"), F.lit(True).alias("debit")),
            F.struct(F.col("to_account_no").alias("account_no"), F.lit(False).alias("debit")),
        )).alias("leg"),
    ).select("transaction_id", "amount", "to_account_no", "leg.account_no", "leg.debit").filter(
        F.col("account_no").isNotNull())
    return legs.groupBy("account_no").agg(
        F.lit(day).alias("summary_date"),
        F.sum(F.when(F.col("debit"), F.col("amount")).otherwise(0)).cast("decimal(25,2)").alias("total_debit"),
        F.sum(F.when(~F.col("debit"), F.col("amount")).otherwise(0)).cast("decimal(25,2)").alias("total_credit"),
        F.countDistinct("transaction_id").cast("bigint").alias("txn_count"),
        F.max("amount").cast("decimal(15,2)").alias("max_single_txn"),
        F.countDistinct(F.when(F.col("debit"), F.col("to_account_no"))).cast("bigint").alias("distinct_payees"),
    ).select("account_no", "summary_date", "total_debit", "total_credit", "txn_count", "max_single_txn",
             "distinct_payees")


def behavior_profiles(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's 60-day profile as of ``as_of`` (customers without activity get zeros).

    The mean is an exact decimal quotient; the population standard deviation
    comes from Spark's numerically stable moment aggregate.  Both are rounded
    half away from zero once, at the end.
    """
    start = as_of - dt.timedelta(days=PROFILE_WINDOW_DAYS)
    sent = (
        txns.filter((F.col("transaction_status") == "COMPLETED")
                    & (F.col("transaction_timestamp") >= utc_instant(start)))
        .join(accounts.select(F.col("account_no").alias("from_account_no"), "customer_id"), "from_account_no")
    )
    per_customer = sent.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("s"),
        F.stddev_pop("amount").alias("sd"),
        F.countDistinct("to_account_no").alias("payees"),
    )
    mean = F.col("s") / F.col("n").cast("decimal(20,0)")
    std = F.col("sd").cast("decimal(38,10)")
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return joined.select(
        "customer_id",
        F.lit(start).alias("window_start"),
        F.lit(as_of).alias("window_end"),
        F.when(has, round_half_up(mean, 2, 15)).otherwise(F.lit(0)).cast("decimal(15,2)").alias("avg_txn_amount"),
        round_half_up(F.coalesce(F.col("n"), F.lit(0)).cast("decimal(20,0)") / F.lit(PROFILE_WINDOW_DAYS), 2, 8)
        .alias("avg_daily_txn_count"),
        F.when(has, round_half_up(F.col("s") / F.lit(2), 2, 15)).otherwise(F.lit(0)).cast("decimal(15,2)")
        .alias("avg_monthly_outflow"),
        F.when(has, round_half_up(std, 2, 15)).otherwise(F.lit(0)).cast("decimal(15,2)")
        .alias("stddev_txn_amount"),
        F.coalesce(F.col("payees"), F.lit(0)).cast("int").alias("total_unique_payees"),
    )


PROFILE_VALUE_COLUMNS = ["window_end", "avg_txn_amount", "avg_daily_txn_count", "avg_monthly_outflow",
                         "stddev_txn_amount", "total_unique_payees"]


def merge_profiles(spark, fresh: DataFrame, table: str, stored: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert fresh profiles into the profile table on (customer_id, window_start).

    The table is seeded from the stored profiles on first use.  Rows whose
    values did not change keep their ``updated_at`` and ``profile_id``, so a
    rerun for the same day changes nothing.
    """
    from ..operators.tables import read_if_exists, upsert as _upsert
    current = read_if_exists(spark, table)
    if current is None:
        _upsert(spark, stored, table, ["customer_id", "window_start"], partition_by=["window_start"])
        current = read_if_exists(spark, table)
    old = current.join(fresh.select("window_start").dropDuplicates(), "window_start", "left_semi").select(
        "customer_id", "window_start", *[F.col(c).alias("old_" + c) for c in PROFILE_VALUE_COLUMNS],
        F.col("profile_id").alias("old_profile_id"), F.col("updated_at").alias("old_updated_at"))
    merged = fresh.join(old, ["customer_id", "window_start"], "left")
    same = F.lit(True)
    for c in PROFILE_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("old_" + c))
    rows = merged.select(
        F.coalesce(F.col("old_profile_id"), F.xxhash64("customer_id", "window_start")).alias("profile_id"),
        "customer_id", "window_start", *PROFILE_VALUE_COLUMNS,
        F.when(same, F.col("old_updated_at")).otherwise(utc_instant(run_ts)).alias("updated_at"),
    )
    return _upsert(spark, rows, table, ["customer_id", "window_start"], partition_by=["window_start"])


# --------------------------------------------------------------------------------------
# Jobs

DEFAULT_AS_OF = dt.date(2025, 3, 1)
DEFAULT_SUMMARY_DAY = dt.date(2025, 2, 28)


def run_nightly_daily_summary(spark, base_dir: str, as_of=DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Summarise the day before ``as_of`` and upsert it into the summary table."""
    day = _as_date(as_of) - dt.timedelta(days=1)
    txns = Bank(spark, base_dir).transactions_between(day, day + dt.timedelta(days=1))
    checkpoint_dir(spark)
    result = daily_summaries(txns, day).checkpoint(eager=True)
    table = table or default_output(spark, "daily_transaction_summary", base_dir)
    upsert(spark, result, table, ["account_no", "summary_date"], partition_by=["summary_date"])
    return result


def run_daily_summary_backfill(spark, base_dir: str, table: str | None = None) -> DataFrame:
    """Summaries for every day of the feed in one pass, written by dynamic overwrite per day."""
    from ..operators.tables import replace_partitions
    checkpoint_dir(spark)
    result = daily_summaries(Bank(spark, base_dir).transactions).checkpoint(eager=True)
    table = table or default_output(spark, "daily_transaction_summary", base_dir)
    replace_partitions(result, table, ["summary_date"])
    return result


def run_daily_summary_two_leg(spark, base_dir: str, day=DEFAULT_SUMMARY_DAY) -> DataFrame:
    day = _as_date(day)
    return daily_summary_two_leg(Bank(spark, base_dir).transactions_between(day, day + dt.timedelta(days=1)), day)


def run_nightly_behavior_profile(spark, base_dir: str, as_of=DEFAULT_AS_OF, table: str | None = None,
                                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Refresh every customer's 60-day profile and upsert it into the profile table."""
    b = Bank(spark, base_dir)
    as_of = _as_date(as_of)
    since = as_of - dt.timedelta(days=PROFILE_WINDOW_DAYS)
    checkpoint_dir(spark)
    fresh = behavior_profiles(b.account_holder, b.bank_account, b.transactions_between(since, None), as_of).checkpoint(eager=True)
    table = table or default_output(spark, "customer_behavior_profile", base_dir)
    run_ts = run_ts or dt.datetime.combine(as_of, dt.time(2, 0))
    merge_profiles(spark, fresh, table, b.behavior_profile, run_ts)
    return fresh
