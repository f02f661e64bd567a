"""The next row of the same key in a global order, without a per-key window.

A window partitioned by the key sorts every row of a key in one task, so a
key holding a third of the rows would make one task do a third of the work.
Here the rows are range-partitioned on (key, order...), which splits a hot
key across tasks; each partition finds the next row locally, and the last
row of every partition looks up the first row of the next non-empty
partition in a broadcast table with one row per partition. The ranged rows
are checkpointed first so both steps see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.session import checkpoint_root


def with_next(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str],
              prefix: str = "next_", partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the values of the following row
    of the same ``key`` in ``order_by`` order, null for a key's last row.

    ``(key, *order_by)`` must be unique per row.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key), *[F.col(c) for c in order_by]]
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("__pid").orderBy(*order)
    local = ranged.withColumn("__nk", F.lead(key).over(w))
    for c in carry:
        local = local.withColumn(f"__n_{c}", F.lead(c).over(w))
    firsts = (ranged.groupBy("__pid")
              .agg(F.min(F.struct(*order, *[F.col(c).alias(f"__f_{c}") for c in carry])).alias("__f"))
              .select("__pid", F.col(f"__f.{key}").alias("__fk"),
                      *[F.col(f"__f.__f_{c}").alias(f"__f_{c}") for c in carry]))
    # For each partition, the first row of the next non-empty partition.
    following = firsts.select(
        "__pid",
        *[F.first(col, ignorenulls=False).over(
            Window.orderBy("__pid").rowsBetween(1, 1)).alias(f"__x{col}")
          for col in ["__fk", *[f"__f_{c}" for c in carry]]])
    joined = local.join(F.broadcast(following), "__pid", "left")
    next_here = F.coalesce(F.col("__nk") == F.col(key), F.lit(False))
    next_there = F.col("__nk").isNull() & F.coalesce(F.col("__x__fk") == F.col(key), F.lit(False))
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(next_here, F.col(f"__n_{c}"))
                             .when(next_there, F.col(f"__x__f_{c}")))
    out = out.withColumn(f"has_{prefix.rstrip('_')}", next_here | next_there)
    drop = ["__pid", "__nk", "__x__fk", *[f"__n_{c}" for c in carry],
            *[f"__x__f_{c}" for c in carry]]
    return out.drop(*drop)
