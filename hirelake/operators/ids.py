"""Dense sequential ids in a global order, computed in parallel.

A global ``row_number`` would send every row to one task. Instead the rows
are range-partitioned on the ordering columns, each partition ranks its own
rows, and a running total of the partition sizes (one row per partition,
broadcast) turns local ranks into global ones. The ranked rows are
checkpointed to the session's checkpoint folder first so that the sizes and
the ranks are computed from the same materialised partitioning, even if
executors are lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root


def sequential_ids(df: DataFrame, order_by: Sequence[str], base: Column, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name = base + rank`` where rank runs 1, 2, ... in ``order_by`` order.

    ``order_by`` must be unique per row for the ranks to be deterministic.
    ``base`` may be a column of a one-row aggregate attached to ``df``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in order_by]
    local = (df.repartitionByRange(n, *order)
             .withColumn("__pid", F.spark_partition_id())
             .withColumn("__r", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
             .checkpoint(eager=True))
    sizes = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(F.sum("__cnt").over(
            Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("__pid", "__off")), "__pid")
            .withColumn(name, (base + F.col("__off") + F.col("__r")).cast("long"))
            .drop("__pid", "__r", "__off"))
