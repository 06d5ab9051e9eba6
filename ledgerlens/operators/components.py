"""Groups of records that are linked, directly or through others, by values they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def linked_groups(links: DataFrame, record: str, value: str) -> DataFrame:
    """The group of every record that shares a value with another.

    ``links`` has one row per record and value.  Returns ``record`` and ``group_id``, the
    smallest record of the group; records that share nothing are absent.

    Each round lets every group join the smallest group that it shares a value with, all
    at once.  A group that moves to one which itself moves on follows it, so long chains
    shrink by more than half a round.  Values are compared through their smallest
    group, never pair by pair, so a value of very many records costs one row for each.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.col(record).alias("record"), F.col(value).alias("value")).distinct()
    shared = links.groupBy("value").agg(F.count("*").alias("records")).where("records > 1").select("value")
    links = links.join(shared, "value").checkpoint(eager=True)
    groups = links.select("record", F.col("record").alias("group_id")).distinct()
    held = links.select(F.col("record").alias("group_id"), "value")
    while True:
        smallest = held.groupBy("value").agg(F.min("group_id").alias("to"))
        moves = held.join(smallest, "value").groupBy("group_id").agg(F.min("to").alias("to")).where("to < group_id").checkpoint(eager=True)
        if moves.isEmpty():
            return groups.select(F.col("record").alias(record), "group_id")
        while True:  # follow groups that move on; each pass doubles the steps
            onward = moves.select(F.col("group_id").alias("to"), F.col("to").alias("next"))
            moves = moves.join(onward, "to", "left").select("group_id", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")).checkpoint(eager=True)
            if moves.where("moved").isEmpty():
                break
            moves = moves.drop("moved")
        moves = moves.drop("moved")
        groups = groups.join(moves, "group_id", "left").select("record", F.coalesce("to", "group_id").alias("group_id")).checkpoint(eager=True)
        held = held.join(moves, "group_id", "left").select(F.coalesce("to", "group_id").alias("group_id"), "value").distinct().checkpoint(eager=True)
