"""Generic data tests: each returns the violations as a DataFrame.

An empty result means the test passes. Counts are computed by aggregates
that run partially before the shuffle; no violating row is ever collected
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "cnt") -> DataFrame:
    """Key combinations held by more than one row (nulls group together)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def repeated_values(df: DataFrame, column: str, count_name: str = "cnt") -> DataFrame:
    """Non-null values of ``column`` held by more than one row."""
    return duplicate_keys(df.where(F.col(column).isNotNull()).select(column), [column], count_name)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with its number of null rows, from a single aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def rejected_values(df: DataFrame, column: str, accepted: Sequence[str],
                    count_name: str = "cnt") -> DataFrame:
    """Each non-null value outside ``accepted`` (exact comparison) with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def dangling_keys(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent.field``."""
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def dangling_key_count(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Number of dangling child rows, as a one-row DataFrame ``violations``.

    The child keys are counted per value first, so the anti-join moves one
    row per distinct key however many rows share it.
    """
    per_key = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("__n")))
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return (per_key.join(parents, column, "left_anti")
            .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("violations")))


def key_and_null_counts(df: DataFrame, unique: str | None, not_null: Sequence[str]) -> DataFrame:
    """Failures of a relation's unique test and of its not-null tests, in one pass.

    Rows are grouped by the unique column (partially, before the shuffle),
    keeping per group its row count and the nulls of each not-null column;
    a second aggregate over the groups gives one row with ``repeated`` (the
    number of non-null values held by more than one row) and ``nulls_<col>``
    per not-null column.
    """
    nulls = {c: F.count_if(F.col(c).isNull()).cast("long").alias(f"__z{i}")
             for i, c in enumerate(not_null) if c != unique}
    if unique is None:
        return df.agg(*[e.alias(f"nulls_{c}") for c, e in nulls.items()])
    per_key = df.groupBy(unique).agg(F.count(F.lit(1)).alias("__n"), *nulls.values())
    out = [F.count_if(F.col(unique).isNotNull() & (F.col("__n") > 1)).cast("long").alias("repeated")]
    for i, c in enumerate(not_null):
        if c == unique:
            out.append(F.coalesce(F.sum(F.when(F.col(unique).isNull(), F.col("__n"))), F.lit(0))
                       .cast("long").alias(f"nulls_{c}"))
        else:
            out.append(F.coalesce(F.sum(f"__z{i}"), F.lit(0)).cast("long").alias(f"nulls_{c}"))
    return per_key.agg(*out)


def keyed_rule_counts(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """Primary-key surplus and per-row rule counts of a relation, in one pass.

    One row: ``surplus``, the rows a primary key on ``key`` would refuse
    (null keys plus every row beyond the first per key), and one count per
    named row rule. Rows are grouped by the key first (partially, before the
    shuffle) and the counts summed over the groups.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.coalesce(rule, F.lit(False))).alias(f"__r_{name}")
          for name, rule in rules.items()])
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__n")).otherwise(F.col("__n") - 1)),
                   F.lit(0)).cast("long").alias("surplus"),
        *[F.coalesce(F.sum(f"__r_{name}"), F.lit(0)).cast("long").alias(name) for name in rules])
