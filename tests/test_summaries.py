import datetime as dt

import pytest

from ledgerlens.plans import summaries, summaries_sql
from ledgerlens.sources.tables import Bank

from .oracle import assert_matches_sql


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_nightly_summary_and_rerun(spark, sf001, scratch):
    table = scratch + "/summary"
    first = summaries.run_nightly_daily_summary(spark, sf001, table=table)
    assert assert_matches_sql(first, summaries_sql.NIGHTLY_DAILY_SUMMARY_SQL, sf001) > 0
    summaries.run_nightly_daily_summary(spark, sf001, table=table)
    stored = spark.read.parquet(table)
    assert stored.count() == first.count()


def test_backfill(spark, sf001, scratch):
    df = summaries.run_daily_summary_backfill(spark, sf001, table=scratch + "/bf")
    assert assert_matches_sql(df, summaries_sql.DAILY_SUMMARY_BACKFILL_SQL, sf001) > 0
    assert spark.read.parquet(scratch + "/bf").count() == df.count()


def test_two_leg(spark, sf001):
    df = summaries.run_daily_summary_two_leg(spark, sf001)
    assert assert_matches_sql(df, summaries_sql.DAILY_SUMMARY_TWO_LEG_SQL, sf001) > 0


def test_profile_and_idempotent_upsert(spark, sf001, scratch):
    table = scratch + "/profiles"
    fresh = summaries.run_nightly_behavior_profile(spark, sf001, table=table)
    assert assert_matches_sql(fresh, summaries_sql.NIGHTLY_BEHAVIOR_PROFILE_SQL, sf001) > 0
    before = sorted(map(tuple, spark.read.parquet(table).collect()))
    summaries.run_nightly_behavior_profile(spark, sf001, table=table,
                                           run_ts=dt.datetime(2030, 1, 1))
    after = sorted(map(tuple, spark.read.parquet(table).collect()))
    assert before == after
    stored = Bank(spark, sf001).behavior_profile.count()
    assert len(after) >= stored


def test_two_leg_splits_a_transfer_between_accounts(spark):
    # made-up rows: one transfer 1 -> 2 and one self transfer on account 3
    rows = [(1, 1, 2, "100.00", "COMPLETED", dt.datetime(2025, 2, 28, 10)),
            (2, 3, 3, "50.00", "COMPLETED", dt.datetime(2025, 2, 28, 11)),
            (3, 1, None, "7.00", "FAILED", dt.datetime(2025, 2, 28, 12))]
    df = spark.createDataFrame(rows, "transaction_id long, from_account_no long, to_account_no long, amount string, "
                                     "transaction_status string, transaction_timestamp timestamp") \
        .withColumn("amount", __import__("pyspark.sql.functions", fromlist=["col"]).col("amount").cast("decimal(15,2)"))
    out = {r.account_no: r for r in summaries.daily_summary_two_leg(df, dt.date(2025, 2, 28)).collect()}
    assert float(out[1].total_debit) == 100 and float(out[1].total_credit) == 0
    assert float(out[2].total_credit) == 100 and out[2].distinct_payees == 0
    assert out[3].txn_count == 1 and float(out[3].total_debit) == 50 and float(out[3].total_credit) == 50
