"""Deterministic keep-first deduplication.

``keep_first`` keeps, per key, the row with the lowest ordering value. It is
written as one aggregate of ``min(struct(order, rest...))`` rather than a
``row_number`` window: the aggregate is partially computed before the
shuffle, so a key holding a large share of the rows never lands whole in
one task, and the result does not depend on input order. Ties on the
ordering value are broken by the remaining columns, so identical copies
collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key (nulls group together): the row with the lowest ``order_by``.

    Rows whose ``order_by`` is null lose to any non-null value. The output
    keeps the input's column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    if not rest:
        out = df.groupBy(*keys).agg(F.min(order_by).alias(order_by))
    else:
        packed = F.struct(F.col(order_by).isNull().alias("__n"), F.col(order_by).alias("__o"),
                          *[F.col(c) for c in rest])
        out = (df.groupBy(*keys).agg(F.min(packed).alias("__k"))
               .select(*keys, F.col("__k.__o").alias(order_by),
                       *[F.col(f"__k.{c}").alias(c) for c in rest]))
    return out.select(*df.columns)
