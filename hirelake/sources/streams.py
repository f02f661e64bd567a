"""Streaming reads of landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.schemas import SCHEMAS
from hirelake.sources.tables import table_path


def _single_name_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source reads folders or globs; a landed table stored as
    one file is read through a glob whose last character is a one-letter
    class, which matches the same single name.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, name: str, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or glob) with the declared schema.

    A file counts once, by its name. It may be older than those read before.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_landed_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a landed table (``<tables_dir>/<name>.parquet``) as an append-only feed."""
    return read_feed_stream(spark, name, _single_name_glob(table_path(tables_dir, name)))
