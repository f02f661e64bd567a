"""Loading tables from a text dump of a database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.schemas import SCHEMAS
from hirelake.sources.stored import StoredTables
from hirelake.sources.tables import conform, unfit

LOADED, ASIDE = "loaded", "set_aside"


def read_dump(spark: SparkSession, path: str, name: str) -> DataFrame:
    r"""The lines of a table's dump with one text column for each declared column.

    Values are separated by tabs. ``\N`` is null; ``\\``, ``\t``, ``\n`` and ``\r``
    stand for a backslash, a tab and line breaks. ``failed_columns`` names the
    columns whose text isn't of the declared type, or that the line lacks; a line
    with too many values fails in its last column.
    """
    fields = SCHEMAS[name].fields
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("parts"))
    rows = lines.select("line", F.size("parts").alias("count"), *(_plain(F.get("parts", F.lit(k))).alias(f.name) for k, f in enumerate(fields)))
    failed = [F.when((F.col("count") <= k) | unfit(f) | F.lit(k == len(fields) - 1) & (F.col("count") > len(fields)), F.lit(f.name)) for k, f in enumerate(fields)]
    rows = rows.withColumn("failed_columns", F.array_compact(F.array(*failed))).drop("count")
    # Filters on the result stay behind ``inline``. Moved before it, they would take each line apart again for every check.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def _plain(text: Column) -> Column:
    """The value that a dump's text stands for."""
    # Between two doubled backslashes, every other backslash begins a sign of its own.
    parts = F.transform(F.split(text, r"\\\\", -1), lambda x: F.replace(F.replace(F.replace(
        x, F.lit(r"\t"), F.lit("\t")), F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")))
    return F.when(text == r"\N", None).when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def dump_load(store: StoredTables, dumps: dict[str, str]) -> DataFrame:
    """Load each table's dump, given by the table's name; return all rows, with null for what didn't fit.

    Rows that fit are stored as typed tables, the others aside with their lines.
    """
    found = []
    for name, path in dumps.items():
        rows, fits = read_dump(store.spark, path, name), F.size("failed_columns") == 0
        store.write(conform(rows.where(fits), name), LOADED, name)
        store.write(rows.where(~fits), ASIDE, name)
        aside = store.read(ASIDE, name)
        fitting = [F.when(~F.array_contains("failed_columns", c), F.col(c)).alias(c) for c in SCHEMAS[name].names]
        aside = conform(aside.select("failed_columns", *fitting), name, keep=["failed_columns"])
        loaded = store.read(LOADED, name).withColumn("failed_columns", F.array().cast("array<string>"))
        found.append(loaded.unionByName(aside).withColumn("table_name", F.lit(name)))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return rows.select("table_name", *(c for c in rows.columns if c not in ("table_name", "failed_columns")), "failed_columns")
