import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import admission, admission_sql
from ledgerlens.operators.sequential import greedy_capacity_fold

from .oracle import assert_matches_sql

CASES = [
    (admission.run_transfer_request_validation, admission_sql.TRANSFER_REQUEST_VALIDATION_SQL),
    (admission.run_transfer_account_checks, admission_sql.TRANSFER_ACCOUNT_CHECKS_SQL),
    (admission.run_daily_limit_check, admission_sql.DAILY_LIMIT_CHECK_SQL),
    (admission.run_sequential_limit_admission, admission_sql.SEQUENTIAL_LIMIT_ADMISSION_SQL),
    (admission.run_transfer_final_decision, admission_sql.TRANSFER_FINAL_DECISION_SQL),
    (admission.run_ledger_balances, admission_sql.LEDGER_BALANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_admission_matches_sql_statement(spark, sf001, job, sql):
    assert assert_matches_sql(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_admission_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_blocked_request_does_not_use_limit(spark):
    # made-up requests: limit 100, amounts 60, 50, 40 on one account-day, 150 on another
    rows = [(1, 7, dt.date(2025, 1, 1), 1, "60"), (2, 7, dt.date(2025, 1, 1), 2, "50"),
            (3, 7, dt.date(2025, 1, 1), 3, "40"), (4, 8, dt.date(2025, 1, 1), 1, "150")]
    df = spark.createDataFrame(rows, "request_id long, acct long, day date, seq int, amount string") \
        .withColumn("amount", F.col("amount").cast("decimal(15,2)")) \
        .withColumn("start", F.lit(0)).withColumn("cap", F.lit(100))
    out = {r.request_id: r for r in greedy_capacity_fold(df, ["acct", "day"], ["seq"], "request_id", "amount",
                                                         "start", "cap").collect()}
    assert [out[i].accepted for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert float(out[3].used_before) == 60.0


def test_final_decisions_are_recorded_once(spark, sf0001, tmp_path):
    for _ in range(2):
        decided = admission.run_transfer_final_decision(spark, sf0001, out_dir=str(tmp_path)).toPandas().set_index("request_id")
    recorded = spark.read.parquet(str(tmp_path / "transactions")).toPandas().set_index("request_id")
    assert sorted(recorded.index) == sorted(decided.index[decided.decision != "REJECTED"]) and recorded.transaction_id.is_unique
    blocked = decided[decided.decision == "BLOCKED"]
    assert all(recorded.remarks[k] == f"BLOCKED: {r}" for k, r in blocked.reason.items())


def test_transaction_ids_stay_unique_when_requests_arrive_in_between(spark, sf0001, tmp_path):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    for name in os.listdir(sf0001):
        if name != "transfer_request.parquet":
            os.symlink(os.path.join(sf0001, name), feed / name)
    requests = spark.read.parquet(f"{sf0001}/transfer_request.parquet")
    requests.filter("request_id % 2 = 1").write.parquet(str(feed / "transfer_request.parquet"))
    admission.run_transfer_final_decision(spark, str(feed), out_dir=out)
    before = {r.request_id: r.transaction_id for r in spark.read.parquet(out + "/transactions").collect()}
    requests.filter("request_id % 2 = 0").write.mode("append").parquet(str(feed / "transfer_request.parquet"))
    admission.run_transfer_final_decision(spark, str(feed), out_dir=out)
    after = {r.request_id: r.transaction_id for r in spark.read.parquet(out + "/transactions").collect()}
    assert len(set(after.values())) == len(after) > len(before) > 0 and before.items() <= after.items()


def test_admission_batch_records_transactions(spark, sf0001, tmp_path):
    recorded = admission.run_transfer_admission_batch(spark, sf0001, out_dir=str(tmp_path))
    statuses = {r.transaction_status for r in recorded.select("transaction_status").distinct().collect()}
    assert statuses <= {"COMPLETED", "BLOCKED"}
    assert recorded.select("transaction_id").distinct().count() == recorded.count()
    blocked = recorded.filter(F.col("transaction_status") == "BLOCKED")
    assert blocked.filter(~F.col("remarks").startswith("BLOCKED: ")).count() == 0
