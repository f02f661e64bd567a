"""Reading corpus tables, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root

#: Most rows of a side that a join may broadcast (rows of a few numbers: under 100 MB).
BROADCAST_ROWS = 1_000_000


#: Rows that Spark hands to Python at once. Texts can be long, and a worker holds a batch as a whole.
BATCH_ROWS = 1000


def with_small_batches(spark: SparkSession) -> SparkSession:
    """The session, set to hand its Python workers batches of BATCH_ROWS rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept as files in the session's checkpoint folder, which every executor can read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bounded(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored side of a join: broadcast if it was counted to hold at most ``rows`` rows, else left to a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def lowest(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The ``count`` rows of each key with the lowest ``draw``, a 64-bit hash, and their ``rank`` from 1 on.

    Only about twice as many are ranked: those below a bound set from the number of
    the key's rows. So no task gets all rows of a common key.
    """
    rows = stored(rows)
    sizes = bounded(stored(rows.groupBy(key).agg(F.count("*").alias("rows_of_key"))))
    near = rows.join(sizes, key).where((F.col("draw") / 2.0**64 + 0.5) * F.col("rows_of_key") <= 2 * count + 100).drop("rows_of_key")
    return near.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("draw"))).where(F.col("rank") <= count)
