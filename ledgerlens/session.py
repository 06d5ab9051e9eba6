"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (all feed timestamps are UTC),
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting, and dynamic partition overwrite for idempotent upserts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
}

WORKSPACE_CONF = "spark.ledgerlens.workspace"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """Return a session with the library defaults applied.

    On a cluster leave ``master`` unset so spark-submit decides; locally pass
    ``local[N]``.  ``shuffle_partitions`` should be sized so one partition of
    the largest shuffle fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def suggested_shuffle_partitions(input_bytes: int, total_cores: int, target_bytes: int = 256 * 1024**2) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``.

    Enough partitions that each holds about ``target_bytes`` of shuffled
    data (so it sorts and aggregates in executor memory without heavy spill),
    and at least three waves of tasks over the cluster's cores.  Adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    return max(3 * total_cores, -(-input_bytes // target_bytes))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's setting).  Only when
    nothing is configured and Spark runs in local mode is a private folder
    created, so that local runs and tests work; on a cluster an unset value
    is an error because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current


def workspace_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their output tables.

    ``spark.ledgerlens.workspace`` if set, else a ``tables`` folder beside the
    checkpoint folder's contents (shared storage on a cluster).
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    path = root + "/tables"
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def ensure_dir(path: str) -> None:
    """Create a local folder if the path is local; remote stores need no mkdir."""
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)


def default_output(spark: SparkSession, job: str, base_dir: str) -> str:
    """Default output folder of a job over the tables in ``base_dir``.

    Keyed by the source folder, so runs over different sources never merge
    into each other's tables, while reruns over the same source upsert into
    their own.
    """
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace_dir(spark)}/{job}/{key}"
