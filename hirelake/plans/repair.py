"""Repairing misspelt values of columns that reports compare exactly."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import plain_letters

#: Accepted values by raw table and column.
ACCEPTED_VALUES = {
    ("raw_candidates", "source"): ["LinkedIn", "Referral", "Career Page"],
    ("raw_applications", "role_level"): ["Junior", "Senior", "Executive"],
    ("raw_interviews", "outcome"): ["Passed", "Rejected", "No Show"],
}


def value_repairs(tables: dict[str, DataFrame]) -> DataFrame:
    """(relation_name, column_name, value, standard_value, cnt) for each value that isn't an accepted one.

    Values are alike if only accents, white space, hyphens, underscores or the case of
    A to Z tell them apart. Each distinct value is compared once, not each row.
    """
    found = []
    for (table, column), accepted in ACCEPTED_VALUES.items():
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("cnt"))
        values = values.where(F.col("value").isNotNull() & ~F.col("value").isin(accepted))
        known = tables[table].sparkSession.createDataFrame([(x,) for x in accepted], "standard_value string")
        known = known.withColumn("key", plain_letters("standard_value"))
        values = values.withColumn("key", plain_letters("value")).join(F.broadcast(known), "key", "left")
        found.append(values.select(F.lit(table).alias("relation_name"), F.lit(column).alias("column_name"), "value", "standard_value", "cnt"))
    return reduce(DataFrame.unionByName, found)


#: Most misspelt values that are sent to every task.
BROADCAST_VALUES = 1_000_000


def repaired(tables: dict[str, DataFrame], repairs: DataFrame) -> dict[str, DataFrame]:
    """The tables with each misspelt value replaced by the accepted one it is like.

    ``repairs`` should be stored: it is counted first. The tables aren't shuffled by
    these columns, as nearly all their rows share a few values.
    """
    few = repairs.limit(BROADCAST_VALUES + 1).count() <= BROADCAST_VALUES
    out = dict(tables)
    for table, column in ACCEPTED_VALUES:
        mine = repairs.where((F.col("relation_name") == table) & F.col("standard_value").isNotNull())
        mine = mine.select(F.col("value").alias(column), F.col("standard_value").alias("_standard"))
        rows = tables[table].join(F.broadcast(mine) if few else mine, column, "left").withColumn(column, F.coalesce("_standard", column))
        out[table] = rows.select(*tables[table].columns)
    return out
