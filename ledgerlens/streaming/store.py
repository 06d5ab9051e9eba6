"""State kept by ``foreachBatch`` jobs: tables written batch by batch, the feed seen so far, and progress.

When Spark replays a batch after a failure or restart, the batch writes the same rows
in the same place: none is lost and none is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from ..functions.columns import event_micros
from ..operators.tables import overwrite_table, read_if_exists, replace_partitions
from ..session import checkpoint_dir
from ..sources.schemas import SCHEMAS
from ..sources.tables import MOVEMENT_COLUMNS, distinct_transactions

FINAL_BATCH = 2**62  # greater than the id of any batch
CYCLE = 16  # batches whose rows wait to be merged together
ONE_DAY = "DATE '1970-01-01'"


class BatchTable:
    """Rows written by micro-batches, in files that grow with the days covered and not with the batches.

    A batch replaces one of ``CYCLE`` slots.  Before a slot is used again, the rows of the
    whole cycle move to a table partitioned by day, which is written anew for the days
    they touch.  ``mark`` is the first batch not merged yet; it says which copy of a row
    counts if a run ends halfway.  ``day`` is the SQL expression of a row's day; ``read`` adds it and ``batch_id``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, day: str = ONE_DAY):
        self.spark, self.path, self.day = spark, path, F.expr(day)
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.schema = StructType([*fields.fields]).add("batch_id", LongType()).add("day", DateType())
        mark = read_if_exists(spark, f"{path}/mark", "mark long")
        self.mark = 0 if mark is None else mark.first()[0]

    def _stored(self, name: str) -> DataFrame:
        found = read_if_exists(self.spark, f"{self.path}/{name}", self.schema)
        return self.spark.createDataFrame([], self.schema) if found is None else found.select(*self.schema.names)

    def read(self, before_batch: int = FINAL_BATCH) -> DataFrame:
        """All rows written by batches before ``before_batch``."""
        merged = self._stored("merged").filter(F.col("batch_id") < min(self.mark, before_batch))
        return merged.unionByName(self._stored("recent").filter((F.col("batch_id") >= self.mark) & (F.col("batch_id") < before_batch)))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch."""
        if batch_id - batch_id % CYCLE > self.mark:
            self._merge(batch_id - batch_id % CYCLE)
        rows = rows.withColumn("day", self.day).withColumn("batch_id", F.lit(batch_id).cast("long")).select(*self.schema.names)
        replace_partitions(rows.withColumn("slot", F.lit(batch_id % CYCLE)), f"{self.path}/recent", ["slot"], clustered=False)

    def _merge(self, end: int) -> None:
        """Move the rows of batches before ``end`` to the table by day."""
        rows = self._stored("recent").filter((F.col("batch_id") >= self.mark) & (F.col("batch_id") < end))
        kept = self._stored("merged").filter(F.col("batch_id") < self.mark).join(rows.select("day").distinct(), "day", "left_semi")
        checkpoint_dir(self.spark)
        replace_partitions(rows.unionByName(kept).checkpoint(eager=True), f"{self.path}/merged", ["day"])
        overwrite_table(self.spark.createDataFrame([(end,)], "mark long"), f"{self.path}/mark")
        self.mark = end


class FeedStore(BatchTable):
    """Distinct transactions seen by a stream: who moved how much, and when."""

    def __init__(self, spark: SparkSession, path: str):
        self.fields = MOVEMENT_COLUMNS
        super().__init__(spark, path, StructType([SCHEMAS["txn_log"][c] for c in self.fields]), "to_date(transaction_timestamp)")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of ``batch`` not seen in earlier batches; return them."""
        rows = distinct_transactions(batch.select(*self.fields))
        days = batch.select(self.day.alias("day")).distinct()
        seen = self.read(batch_id).join(days, "day", "left_semi").select("transaction_id")
        self.write(rows.join(seen, "transaction_id", "left_anti"), batch_id)
        return self._stored("recent").filter(F.col("batch_id") == batch_id)

    def between(self, lo_us: int | None, hi_us: int | None) -> DataFrame:
        """Stored transactions with event time in [lo, hi] (either bound open when None)."""
        rows = self.read()
        for bound, within in ((lo_us, lambda x, at: x >= at), (hi_us, lambda x, at: x <= at)):
            if bound is not None:
                at = F.timestamp_micros(F.lit(bound))
                rows = rows.filter(within(F.col("day"), F.to_date(at)) & within(F.col("transaction_timestamp"), at))
        return rows.drop("batch_id", "day")


class Progress:
    """Per batch, in microseconds: where the slice of event time it judged begins (if it judged one) and the frontier."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(spark, path, "from_us long, frontier_us long")

    def before_batch(self, batch_id: int) -> DataFrame:
        """The rows of earlier batches."""
        return self.table.read(batch_id)

    def frontier(self, batch_id: int) -> int | None:
        """The frontier that earlier batches have reached."""
        return self.before_batch(batch_id).agg(F.max("frontier_us")).first()[0]

    def write(self, batch_id: int, from_us: int | None, frontier_us: int | None) -> None:
        self.table.write(self.spark.createDataFrame([(from_us, frontier_us)], "from_us long, frontier_us long"), batch_id)


def event_range_us(df: DataFrame) -> tuple[int | None, int | None]:
    """Smallest event time and greatest event time up to now, in microseconds.

    A row dated in the future has a wrong clock and must not move a frontier.
    """
    at = event_micros("transaction_timestamp")
    return tuple(df.agg(F.min(at), F.max(F.when(F.col("transaction_timestamp") <= F.current_timestamp(), at))).first())
