"""Time-range windows that stay linear and bounded when one key holds a large share of rows.

A plain ``Window.partitionBy(account)`` sends every row of an account to one
task.  The feed's payroll account alone sends about a tenth of all rows, so
at scale that task would hold a tenth of the table.  The operators here cut
each key's timeline into fixed buckets and partition by ``(key, bucket)``;
each bucket also receives the tail of the previous bucket (rows within one
frame of the bucket start) as context, so a frame ``[t - frame, t]`` is
complete inside the bucket's partition.

Spark evaluates a sliding range frame by re-aggregating the whole frame for
every row, which is quadratic in the rows per frame on a hot key.  So:

* ``trailing_sums`` computes counts and sums as the difference of two
  cumulative frames (``unbounded .. t`` minus ``unbounded .. t - frame - 1µs``),
  both evaluated incrementally: linear, all in the JVM;
* ``trailing_max`` (max is not invertible) puts each frame together from two
  running maxima, over blocks as long as a frame;
* ``latest_prior`` finds the latest earlier flagged timestamp per row from a
  within-bucket running maximum plus a prefix maximum over a per-bucket
  summary, which has one row per (key, bucket) and so stays small.

All three are exact; none needs the whole history of a key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, ts_us: str, frame_us: int, bucket_us: int) -> DataFrame:
    """Each row in its own bucket, plus a context copy in the next bucket when within one frame of it."""
    if bucket_us < frame_us:
        raise ValueError("bucket must be at least as long as the frame")
    home = F.expr(f"(`{ts_us}` - pmod(`{ts_us}`, {bucket_us})) div {bucket_us}")
    reaches_next = F.col(ts_us) >= (F.col("_wb_home") + 1) * F.lit(bucket_us) - F.lit(frame_us)
    return df.withColumn("_wb_home", home).withColumn(
        "_wb", F.explode(F.when(reaches_next, F.array(F.col("_wb_home"), F.col("_wb_home") + 1))
                         .otherwise(F.array(F.col("_wb_home")))))


def deal_by_time(df: DataFrame, keys: list[str], ts_us: str, frame_us: int, bucket_us: int) -> DataFrame:
    """Deal the rows out by key and time bucket (``_wb``), with one frame of context before each bucket.

    Rows that are not context have ``_wb`` equal to ``_wb_home``.
    """
    # Without this, rows that a join has left together by key alone would stay so, a busy key in one task.
    return _bucketed(df, ts_us, frame_us, bucket_us).repartition(*keys, "_wb")


def trailing_sums(
    df: DataFrame,
    keys: list[str],
    ts_us: str,
    frame_us: int,
    measures: dict[str, Column],
    bucket_us: int | None = None,
    maxima: dict[str, Column] | None = None,
) -> DataFrame:
    """Add, per row, the sum of each measure over rows of the same key with ``ts_us`` in ``[t - frame, t]``.

    Rows with equal timestamps are all in each other's frame.  Measures are
    additive expressions: use ``when(cond, 1).otherwise(0)`` for counts and
    ``when(cond, amount)`` for conditional sums (empty frames give 0).
    ``bucket_us`` defaults to four frames.  ``maxima`` are added as by ``trailing_max``,
    bucket by bucket, so they need no shuffle of their own.
    """
    bucket_us = bucket_us or 4 * frame_us
    staged = deal_by_time(df, keys, ts_us, frame_us, bucket_us)
    order = Window.partitionBy(*keys, "_wb").orderBy(F.col(ts_us))
    upto = order.rangeBetween(Window.unboundedPreceding, 0)
    before = order.rangeBetween(Window.unboundedPreceding, -(frame_us + 1))
    cols = [
        (F.coalesce(F.sum(m).over(upto), F.lit(0)) - F.coalesce(F.sum(m).over(before), F.lit(0))).alias(name)
        for name, m in measures.items()
    ]
    framed = staged.select("*", *cols)
    for name, value in (maxima or {}).items():
        framed = trailing_max(framed, [*keys, "_wb"], ts_us, frame_us, value, name)
    return framed.filter(F.col("_wb") == F.col("_wb_home")).drop("_wb", "_wb_home")


def trailing_max(df: DataFrame, keys: list[str], ts_us: str, frame_us: int, value: Column, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value`` (null ignored) over ``[t - frame, t]`` of the same key.

    Time is cut into blocks of one frame, so a row's frame is the beginning of its own
    block and the end of the one before.  Every row also goes to the next block, one
    frame later.  There, the rows up to ``t`` are the first part, and the moved rows
    from ``t`` on are the second: two running maxima.
    """
    moved = F.col("_tm_moved")
    staged = df.withColumn("_tm_value", value).withColumn("_tm_moved", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_tm_at", F.col(ts_us) + moved * frame_us).withColumn("_tm_block", F.col("_tm_at") - F.pmod("_tm_at", F.lit(frame_us)))
    block = Window.partitionBy(*keys, "_tm_block")
    upto = block.orderBy("_tm_at").rangeBetween(Window.unboundedPreceding, 0)
    onward = block.orderBy(F.desc("_tm_at")).rangeBetween(Window.unboundedPreceding, 0)
    own, earlier = (F.max(F.when(moved == k, F.col("_tm_value"))).over(w) for k, w in enumerate((upto, onward)))
    return staged.withColumn(name, F.greatest(own, earlier)).filter(moved == 0).drop("_tm_value", "_tm_moved", "_tm_at", "_tm_block")


def latest_prior(
    df: DataFrame,
    keys: list[str],
    ts_us: str,
    flag: Column,
    bucket_us: int,
    prior_col: str = "prior_ts_us",
    peers_col: str = "peer_flagged",
) -> DataFrame:
    """Per row, the latest strictly earlier ``ts_us`` of a flagged row of the same key.

    Also returns ``peers_col``: how many flagged rows of the key share the
    row's own timestamp (the row itself included), so callers can treat
    equal-time rows as they need.
    """
    bucketed = df.withColumn("_lp_flag", F.coalesce(flag, F.lit(False))).withColumn(
        "_lp_b", F.expr(f"(`{ts_us}` - pmod(`{ts_us}`, {bucket_us})) div {bucket_us}"))
    base = bucketed.repartition(*keys, "_lp_b")
    flagged_ts = F.when(F.col("_lp_flag"), F.col(ts_us))
    order = Window.partitionBy(*keys, "_lp_b").orderBy(F.col(ts_us))
    staged = base.select(
        "*",
        F.max(flagged_ts).over(order.rangeBetween(Window.unboundedPreceding, -1)).alias("_lp_in"),
        F.sum(F.col("_lp_flag").cast("long")).over(order.rangeBetween(0, 0)).alias(peers_col),
    )
    per_bucket = bucketed.groupBy(*keys, "_lp_b").agg(F.max(flagged_ts).alias("_lp_bmax"))
    before = per_bucket.select(
        *keys, "_lp_b",
        F.max("_lp_bmax").over(
            Window.partitionBy(*keys).orderBy("_lp_b").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_lp_before"),
    )
    joined = staged.join(before, on=[*keys, "_lp_b"], how="left")
    return joined.withColumn(prior_col, F.greatest("_lp_in", "_lp_before")).drop(
        "_lp_flag", "_lp_b", "_lp_in", "_lp_before"
    )
