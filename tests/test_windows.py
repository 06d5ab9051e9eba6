import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MICROS_PER_HOUR, event_micros
from ledgerlens.operators.windows import latest_prior, trailing_max, trailing_sums


@pytest.fixture()
def bursty(spark):
    # made-up feed: three accounts, one very busy, many equal timestamps, some null amounts
    rnd = random.Random(7)
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for i in range(3000):
        acct = 1 if i % 3 else rnd.choice([2, 3])
        ts = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9) // 7 * 7)
        amt = None if i % 17 == 0 else Decimal(rnd.randrange(1, 10_000_00)) / 100
        rows.append((i, acct, ts, amt))
    df = spark.createDataFrame(rows, "id long, acct long, ts timestamp, amount decimal(15,2)")
    return df.withColumn("ts_us", event_micros("ts"))


def _sliding_frames(df, frame):
    w = Window.partitionBy("acct").orderBy("ts_us").rangeBetween(-frame, 0)
    return df.select("id", F.count("amount").over(w).alias("n"), F.sum("amount").over(w).alias("s"),
                     F.max("amount").over(w).alias("m"))


@pytest.mark.parametrize("batch_rows", ["5", "37", "10000"])
def test_trailing_windows_match_sliding_frames(spark, bursty, batch_rows):
    frame = 24 * MICROS_PER_HOUR
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        sums = trailing_sums(bursty, ["acct"], "ts_us", frame,
                             {"n": F.when(F.col("amount").isNotNull(), 1).otherwise(0),
                              "s": F.coalesce(F.col("amount"), F.lit(0))}, bucket_us=2 * frame)
        got = trailing_max(sums, ["acct"], "ts_us", frame, F.col("amount"), "m")
        got = {r.id: (r.n, r.s, r.m) for r in got.select("id", "n", "s", "m").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = {r.id: (r.n, r.s or Decimal(0), r.m) for r in _sliding_frames(bursty, frame).collect()}
    assert got == want


def test_maxima_beside_sums_match_sliding_frames(spark, bursty):
    frame = 24 * MICROS_PER_HOUR
    got = trailing_sums(bursty, ["acct"], "ts_us", frame, {"n": F.when(F.col("amount").isNotNull(), 1).otherwise(0)}, maxima={"m": F.col("amount")})
    assert {r.id: (r.n, r.m) for r in got.collect()} == {r.id: (r.n, r.m) for r in _sliding_frames(bursty, frame).collect()}


def test_latest_prior_matches_brute_force(spark, bursty):
    flag = F.col("amount") > 5000
    got = {r.id: (r.prior_ts_us, r.peer_flagged) for r in
           latest_prior(bursty, ["acct"], "ts_us", flag, bucket_us=24 * MICROS_PER_HOUR).collect()}
    rows = bursty.collect()
    for r in rows[:400]:
        prior = [o.ts_us for o in rows if o.acct == r.acct and o.ts_us < r.ts_us and o.amount is not None
                 and o.amount > 5000]
        peers = [o for o in rows if o.acct == r.acct and o.ts_us == r.ts_us and o.amount is not None
                 and o.amount > 5000]
        assert got[r.id] == (max(prior) if prior else None, len(peers))
