"""Fixity audit of web archives with Merkle trees.

Each archive file is a run of WARC records.  Its tree has a leaf per record
(hash of offset, length and bytes) and nodes over ordered ranges of ``FANOUT``
children.  Two replicas are compared root by root; only below a root that
differs are the next nodes compared, and so on down to the damaged records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import settle

FANOUT = 16
RECORDS_PER_FILE = 1000


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """The bytes of a WARC 1.1 resource record."""
    payload = F.coalesce(body.cast("binary"), F.lit("").cast("binary"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))


def record_hashes(pages: DataFrame) -> DataFrame:
    """Hash every page's record and lay the records out in archive files.

    Returns ``archive, position, page_id, start, length, hash``.  Ids are dealt to
    files in ranges of ``RECORDS_PER_FILE``; inside a file records stand by
    id, then hash, and ``start`` is the byte offset.  Pages that repeat an id
    follow each other and pages without an id share a file.  Null urls and
    bodies are written as empty.
    """
    record = warc_record(F.col("url"), F.col("html"), F.col("page_id"))
    hashed = pages.select(
        F.floor(F.col("page_id") / RECORDS_PER_FILE).alias("archive"), F.col("page_id").cast("long").alias("page_id"),
        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash"))
    order = Window.partitionBy("archive").orderBy("page_id", "hash")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select(
        "archive", (F.row_number().over(order) - 1).cast("long").alias("position"), "page_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"), "length", "hash")


def merkle_levels(records: DataFrame, depth: int) -> DataFrame:
    """All nodes above the records: ``archive, level, position, start, end, hash``; level 0 is the records."""
    level = records.select("archive", F.lit(0).alias("level"), "position", "start", (F.col("start") + F.col("length")).alias("end"),
                           "hash")
    levels = [level]
    for k in range(1, depth + 1):
        child = F.struct("position", "hash")
        level = level.groupBy("archive", F.floor(F.col("position") / FANOUT).alias("parent")).agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_list(child)).alias("children")
        ).select("archive", F.lit(k).alias("level"), F.col("parent").alias("position"), "start", "end",
                 F.sha2(F.concat_ws("", F.col("children.hash")), 256).alias("hash"))
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ.

    ``first`` and ``second`` are results of ``record_hashes``.  Returns
    ``archive, position, start, page_id, replica_page_id, status``: ``changed``
    where both have a record of the page, ``missing`` or ``added`` where only
    the first or only the second has one.  Equal replicas, and two empty ones,
    give no rows.
    """
    first, second = settle(first), settle(second)
    most = first.agg(F.max("position")).unionByName(second.agg(F.max("position"))).agg(F.max("max(position)")).first()[0] or 0
    depth = 1
    while FANOUT ** depth <= most:
        depth += 1
    trees = [settle(merkle_levels(x, depth)) for x in (first, second)]
    wrong = None
    for level in range(depth, -1, -1):
        a, b = (t.where(F.col("level") == level).select("archive", "position", "hash") for t in trees)
        if wrong is not None:  # only the children of nodes that differ
            up = [F.col("archive").eqNullSafe(F.col("in_archive")), F.floor(F.col("position") / FANOUT) == F.col("parent")]
            a, b = (x.join(wrong, up, "left_semi") for x in (a, b))
        b = b.toDF("archive_b", "position_b", "hash_b")
        same_place = F.col("archive").eqNullSafe(F.col("archive_b")) & (F.col("position") == F.col("position_b"))
        apart = a.join(b, same_place, "full").where(~F.col("hash").eqNullSafe(F.col("hash_b")))
        wrong = settle(apart.select(
            F.when(F.col("position").isNull(), F.col("archive_b")).otherwise(F.col("archive")).alias("in_archive"),
            F.coalesce("position", "position_b").alias("parent")))
    here = [F.col("archive").eqNullSafe(F.col("in_archive")), F.col("position") == F.col("parent")]
    mine, theirs = (x.join(wrong, here, "left_semi") for x in (first, second))
    # A lost or added record moves those behind it.  They are found again by their hash; what is left is matched by id.
    moved = _paired(mine, theirs, ["archive", "page_id", "hash"])
    left = [moved.where(F.col(f"{other}.position").isNull()).select(f"{side}.*").where("position is not null") for side, other in (("mine", "theirs"), ("theirs", "mine"))]
    status = F.when(F.col("mine").isNull(), "added").when(F.col("theirs").isNull(), "missing").otherwise("changed")
    return _paired(*left, ["archive", "page_id"]).select(
        *[F.when(F.col("mine").isNull(), F.col(f"theirs.{c}")).otherwise(F.col(f"mine.{c}")).alias(c) for c in ("archive", "position", "start")],
        F.col("mine.page_id").alias("page_id"), F.col("theirs.page_id").alias("replica_page_id"), status.alias("status"))


def _paired(mine: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Records of both replicas side by side, as ``mine`` and ``theirs``: the n-th of equal ``keys`` with the n-th, null where one side has none."""
    sides = []
    for side, records in (("mine", mine), ("theirs", theirs)):
        turn = F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
        sides.append(records.select(F.struct(*records.columns).alias(side), *[F.col(k).alias(f"{side}_{k}") for k in keys], turn.alias(f"{side}_turn")))
    same = [F.col(f"mine_{k}").eqNullSafe(F.col(f"theirs_{k}")) for k in (*keys, "turn")]
    return sides[0].join(sides[1], same, "full").select("mine", "theirs")
