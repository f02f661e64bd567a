"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from hirelake import __version__

# Stored state is kept per library version, so a new release never resumes
# from state written under different rules.
WAREHOUSE_SUBDIR = f"hirelake-{__version__}"


def build_session(app_name: str = "hirelake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution coalesces small shuffle partitions, splits skewed
    join partitions and turns sort-merge joins into broadcast joins when the
    measured size of one side is under the broadcast threshold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


#: Bytes that a task reads at most, of files and of shuffled rows. Compressed ids and dates take over ten
#: times as much memory once they are grouped or sorted, so Spark's own 128 and 64 MB come to gigabytes.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

#: Partitions that a shuffle begins with. Spark joins small ones up to the size above, but never splits those of a
#: grouping, so that with few of them a task would grow with the tables.
FIRST_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400"}


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """The session, set to TASK_BYTES and FIRST_PARTITIONS where it has no values of its own."""
    for name, value in (TASK_BYTES | FIRST_PARTITIONS).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: a sub-folder of the session's warehouse dir."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base.rstrip("/") + "/" + WAREHOUSE_SUBDIR


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder under the warehouse, which is registered as the checkpoint dir.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    root = conf or warehouse_root(spark) + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_slug(tables_dir: str) -> str:
    """Stable folder name for the stored state of one landed dataset."""
    import hashlib
    norm = os.path.normpath(tables_dir)
    tail = "_".join(p for p in norm.split(os.sep)[-2:] if p)
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tail)
    return f"{safe}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
