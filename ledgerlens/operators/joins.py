"""Join shapes Spark has no single operator for: as-of lookups and time-band joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    how: str = "left",
) -> DataFrame:
    """Join each left row to the right row of its key with the greatest ``right_time <= left_time``.

    Right rows become validity intervals ``[right_time, next right_time)``
    (a window over the right side only, which holds few rows per key), so the
    join is an equi-join on the key with a range condition and returns at
    most one right row per left row; no per-left-row aggregation is needed.
    ``right_time`` must be unique per key (stored profiles are unique per
    customer and window).
    """
    nxt = F.lead(F.col(right_time)).over(Window.partitionBy(right_key).orderBy(right_time))
    intervals = right.withColumn("_asof_until", nxt)
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col(left_time) >= F.col(right_time))
        & (F.col("_asof_until").isNull() | (F.col(left_time) < F.col("_asof_until")))
    )
    return left.join(intervals, on=cond, how=how).drop("_asof_until")


def spread_join(left: DataFrame, right: DataFrame, key: str, row_id: str, how: str = "inner", ways: int = 4) -> DataFrame:
    """Join on ``key`` when a single key may hold a large share of ``left``.

    Each key's rows go to ``ways`` tasks, dealt out by ``row_id``.  ``right`` has few rows
    per key and sends a copy of them to each of these tasks.
    """
    return join_dealt(left.withColumn("_way", F.pmod(F.xxhash64(row_id), F.lit(ways))), right, key, how, ways)


def deal_distinct(df: DataFrame, key: str, row_id: str, ways: int = 4) -> DataFrame:
    """The distinct rows, dealt out as ``join_dealt`` needs them, so that both take one shuffle.

    Rows without a key find nothing in a join and are dealt out by ``row_id`` alone.
    """
    way = F.pmod(F.xxhash64(row_id), F.when(F.col(key).isNull(), 2**31).otherwise(ways))
    return df.withColumn("_way", way).repartition(key, "_way").distinct()


def join_dealt(dealt: DataFrame, right: DataFrame, key: str, how: str = "inner", ways: int = 4) -> DataFrame:
    """Join rows that carry their ``_way`` to ``right``, of which every way gets a copy."""
    copies = right.withColumn("_way", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ways - 1).cast("long"))))
    return dealt.join(copies, [key, "_way"], how).drop("_way")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[tuple[str, str]],
    left_ts_us: str,
    right_ts_us: str,
    lower_us: int,
    upper_us: int,
    lower_inclusive: bool = True,
) -> DataFrame:
    """Inner join on key pairs where ``right_ts - left_ts`` lies in ``[lower, upper]``.

    The time axis is cut into buckets as wide as the band; a right row lies
    in one bucket and a left row probes the (at most two) buckets its band
    covers, so the join is an equi-join on (keys, bucket).  A hot key pair is
    thus split by time and never forms one giant join group.
    """
    width = max(upper_us - lower_us, 1)
    lo = F.floor((F.col(left_ts_us) + F.lit(lower_us)) / F.lit(width))
    hi = F.floor((F.col(left_ts_us) + F.lit(upper_us)) / F.lit(width))
    probing = left.withColumn("_band_bucket", F.explode(F.sequence(lo, hi)))
    built = right.withColumn("_band_bucket", F.floor(F.col(right_ts_us) / F.lit(width)))
    cond = F.col("l._band_bucket") == F.col("r._band_bucket")
    for lk, rk in keys:
        cond = cond & (F.col(f"l.{lk}") == F.col(f"r.{rk}"))
    delta = F.col(f"r.{right_ts_us}") - F.col(f"l.{left_ts_us}")
    cond = cond & (delta <= F.lit(upper_us))
    cond = cond & ((delta >= F.lit(lower_us)) if lower_inclusive else (delta > F.lit(lower_us)))
    return probing.alias("l").join(built.alias("r"), on=cond, how="inner")
