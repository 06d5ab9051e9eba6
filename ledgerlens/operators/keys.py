"""Dense surrogate keys without funnelling the table through one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_key(df: DataFrame, order_cols: list[str | Column], key_name: str) -> DataFrame:
    """Add ``key_name`` = 1..n following ``order_cols`` (a total order: ties must not occur).

    A global sort range-partitions the rows; each row gets a
    partition-local index, per-partition row counts (one row per partition,
    so their size is bounded by the partition count) give each partition's
    offset.  The sorted, numbered rows are checkpointed to the shared
    checkpoint folder first so counts and rows come from one materialisation.
    """
    checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order_cols).withColumn("_dk_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    with_part = numbered.withColumn("_dk_part", F.shiftright("_dk_mid", _LOCAL_BITS))
    counts = with_part.groupBy("_dk_part").agg(F.count(F.lit(1)).alias("_dk_n"))
    offsets = counts.select(
        "_dk_part",
        (F.sum("_dk_n").over(Window.orderBy("_dk_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_dk_off"),
    ).fillna(0, subset=["_dk_off"])
    local = F.col("_dk_mid") - F.shiftleft(F.col("_dk_part"), _LOCAL_BITS)
    return (
        with_part.join(F.broadcast(offsets), "_dk_part")
        .withColumn(key_name, (F.col("_dk_off") + local + 1).cast("int"))
        .drop("_dk_mid", "_dk_part", "_dk_off")
    )
