"""Order-dependent folds that no window function expresses.

A greedy capacity fold admits items in order while they fit: an item is
accepted when ``start + accepted so far + amount <= capacity``; a rejected
item does not use capacity, so the outcome of each item depends on the
outcomes of all earlier ones in its group.

The rows are hash-partitioned by the group and sorted within partitions, then
folded by ``mapInPandas``: batches stream through with one running total of
state, so memory stays bounded whatever the size of a group.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greedy_capacity_fold(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    id_col: str,
    amount_col: str,
    start_col: str,
    capacity_col: str,
) -> DataFrame:
    """Return ``id_col, accepted (bool), used_before`` for every row of ``df``.

    ``used_before`` is ``start + accepted amounts before this row`` in its group.
    ``start`` and ``capacity`` are read from the first row of each group.
    """
    staged = (
        df.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                  *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                  F.col(id_col).alias("_id"), F.col(amount_col).cast("decimal(25,2)").alias("_amt"),
                  F.col(start_col).cast("decimal(25,2)").alias("_start"),
                  F.col(capacity_col).cast("decimal(25,2)").alias("_cap"))
        .repartition(*[f"_g{i}" for i in range(len(group_cols))])
        .sortWithinPartitions(*[f"_g{i}" for i in range(len(group_cols))],
                              *[f"_o{i}" for i in range(len(order_cols))], "_id")
    )
    gcols = [f"_g{i}" for i in range(len(group_cols))]
    id_type = df.schema[id_col].dataType.simpleString()

    def fold(batches):
        key = None
        start = cap = used = Decimal(0)
        for pdf in batches:
            accepted, before = [], []
            groups = pdf[gcols].itertuples(index=False, name=None)
            for g, amt, s, c in zip(groups, pdf["_amt"], pdf["_start"], pdf["_cap"]):
                if g != key:
                    key, start, cap, used = g, (s or Decimal(0)), c, Decimal(0)
                base = start + used
                ok = cap is not None and base + amt <= cap
                accepted.append(ok)
                before.append(base)
                if ok:
                    used += amt
            yield pd.DataFrame({"_id": pdf["_id"], "accepted": accepted, "used_before": before})

    out = staged.mapInPandas(fold, f"_id {id_type}, accepted boolean, used_before decimal(25,2)")
    return out.withColumnRenamed("_id", id_col)
