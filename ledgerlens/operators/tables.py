"""Writing result tables: full refresh, key upserts and partition replacement.

Plain Parquet has no MERGE, so an upsert is ``existing anti-join new on the
key`` plus ``new``, limited to the partitions the new rows touch and written
back with dynamic partition overwrite.  The merged rows are checkpointed to
the shared checkpoint folder first: the write replaces files the plan would
otherwise still be reading, and the checkpoint also cuts lineage so a lost
executor does not force a recomputation from the sources.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


MAX_RECORDS_PER_FILE = 5_000_000


def _clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Cluster rows by output partition before a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns so each task
    writes few partition folders (no file per task per folder), and lets
    adaptive execution split a partition value that holds too many rows.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None, clustered: bool = True) -> None:
    """Full refresh: replace whatever the table held.  ``clustered`` is False for rows that are clustered already."""
    writer = ((_clustered(df, partition_by) if clustered else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
              .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table does not hold yet, so a rerun adds nothing; no file is replaced."""
    existing = read_if_exists(df.sparkSession, path, df.schema)
    if existing is not None:
        df = df.join(existing.select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], clustered: bool = True) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rows of a single partition need not be ``clustered``, which saves a shuffle.
    """
    ((_clustered(df, partition_by) if clustered else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(path))


def upsert(spark: SparkSession, new: DataFrame, path: str, keys: list[str],
           partition_by: list[str] | None = None) -> DataFrame:
    """Insert or replace rows of ``new`` by ``keys`` in the table at ``path``.

    Returns the merged rows of the touched partitions (or of the whole table
    when it is not partitioned).  Re-running with the same ``new`` rows
    leaves the table unchanged.
    """
    checkpoint_dir(spark)
    new = new.checkpoint(eager=True)
    existing = read_if_exists(spark, path, new.schema)
    if existing is None:
        if partition_by:
            replace_partitions(new, path, partition_by)
        else:
            overwrite_table(new, path)
        return spark.read.schema(new.schema).parquet(path)
    else:
        if partition_by:
            touched = new.select(*partition_by).dropDuplicates()
            existing = existing.join(touched, partition_by, "left_semi")
        kept = existing.join(new.select(*keys), keys, "left_anti")
        merged = kept.unionByName(new.select(*existing.columns))
    merged = merged.checkpoint(eager=True)
    if partition_by:
        replace_partitions(merged, path, partition_by)
    else:
        overwrite_table(merged, path)
    return merged
