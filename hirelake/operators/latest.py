"""Latest-change-wins merging of a change feed into a keyed table.

The latest change per key is found with one aggregate of ``max(struct(order
columns, payload))``: structs compare field by field, so the maximum is the
change with the greatest ordering values. The aggregate runs partially
before the shuffle, so a key with many changes never lands whole in one
task, and the result does not depend on file order or arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key: str, order_by: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per key: the change with the greatest ``order_by`` values."""
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload])
    return (changes.groupBy(key).agg(F.max(packed).alias("__l"))
            .select(key, *[F.col(f"__l.{c}").alias(c) for c in list(order_by) + list(payload)]))


def apply_latest(base: DataFrame, latest: DataFrame, key: str, is_delete,
                 columns: Sequence[str]) -> DataFrame:
    """Upsert ``latest`` into ``base``: changed keys take the change's image,
    keys whose latest change is a delete disappear, others keep their row."""
    kept = base.join(latest.select(key), key, "left_anti").select(*columns)
    upserts = latest.where(~is_delete).select(*columns)
    return kept.unionByName(upserts)
