"""Reading the landed tables with their declared schemas.

A landed dataset is a folder holding one Parquet table per name, stored as
``<folder>/<name>.parquet`` (a file or a folder of part files). Every read
uses the declared ``StructType``; nothing is inferred, so a job sees the
same types whatever the writer did, and Parquet column pruning and filter
pushdown still apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StructField

from hirelake.functions.dates import ISO_DATE_PATTERN
from hirelake.schemas import SCHEMAS
from hirelake.session import with_small_tasks


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Landing:
    """The landed tables of one dataset, read lazily with declared schemas, in tasks of bounded size."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = with_small_tasks(spark)
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.read("raw_candidates")

    @cached_property
    def applications(self) -> DataFrame:
        return self.read("raw_applications")

    @cached_property
    def interviews(self) -> DataFrame:
        return self.read("raw_interviews")

    @cached_property
    def changes(self) -> DataFrame:
        return self.read("application_changes")

    @cached_property
    def intake(self) -> DataFrame:
        return self.read("candidate_intake")


def conform(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cast delivered columns to the declared schema of table ``name``.

    The casts are strict: under ANSI mode (Spark's default) a value that does
    not fit, such as an unparseable date or a salary beyond decimal(12,2),
    fails the job instead of becoming null. Text dates must be ISO
    ``yyyy-MM-dd``. Columns come out in declared order, after those to keep as
    they are; a missing column is an error.
    """
    schema = SCHEMAS[name]
    return df.select(*keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def unfit(field: StructField) -> Column:
    """Whether a delivered value isn't one of the declared type: no such number or date, too large, or too precise."""
    value = F.col(field.name)
    fits = value.try_cast(field.dataType).isNotNull()
    if isinstance(field.dataType, DateType):
        fits = fits & value.cast("string").rlike(ISO_DATE_PATTERN)
    elif isinstance(field.dataType, DecimalType):
        fits = fits & (value.try_cast(field.dataType) == value.try_cast("decimal(38,12)"))
    return value.isNotNull() & ~fits


def cast_failures(df: DataFrame, name: str) -> DataFrame:
    """Per declared column, how many delivered values aren't of its type.

    One aggregate; the result has one row per column.
    """
    schema = SCHEMAS[name]
    checks = [F.count_if(unfit(f)).cast("long").alias(f.name) for f in schema.fields]
    pairs = ", ".join(f"'{f.name}', `{f.name}`" for f in schema.fields)
    return df.agg(*checks).selectExpr(f"stack({len(schema.fields)}, {pairs}) as (column_name, failures)")
