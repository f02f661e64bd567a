"""Comparing stored file schemas with the declared ones before jobs read them."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.schemas import SCHEMAS, WAREHOUSE_TABLES
from hirelake.sources.tables import table_path

RESULT_SCHEMA = ("table_name string, column_name string, declared_type string, "
                 "found_type string, status string")
#: Part files whose schemas Spark reads at the same time.
READS_AT_ONCE = 32
#: Where Spark's writer puts a table's own schema in a footer.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


class SchemaMismatch(Exception):
    """Raised when a landed table's stored schema differs from its declaration."""


def stored_schemas(spark: SparkSession, tables_dir: str, name: str) -> list[StructType]:
    """The different schemas stored in the table's part files; none if it is absent."""
    path = table_path(tables_dir, name)
    try:
        files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
        if len(files) < 2:
            return [spark.read.parquet(path).schema]
    except AnalysisException:
        return []
    read = spark.read.option("basePath", path)
    with ThreadPoolExecutor(READS_AT_ONCE) as pool:
        found = pool.map(lambda f: read.parquet(unquote(f)).schema, one_of_each_footer(spark, files))
        return list({schema.simpleString(): schema for schema in found}.values())


def one_of_each_footer(spark: SparkSession, files: list[str]) -> list[str]:
    """One part file for each different list of columns in the files' footers.

    One job reads all footers. In a store that Arrow can't open, every file stands for itself.
    """
    try:
        FileSystem.from_uri(files[0])
    except (pa.ArrowException, OSError):
        return files
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    footers = listed.mapInArrow(_footers, "file string, footer string")
    return [r["file"] for r in footers.groupBy("footer").agg(F.min("file").alias("file")).collect()]


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file with the names and types of its columns, as its footer states them."""
    for batch in batches:
        footers = []
        for uri in batch.column("file").to_pylist():
            store, path = FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                footer = pq.read_metadata(file)
            columns = [footer.schema.column(i) for i in range(footer.num_columns)]
            types = [(c.path, c.physical_type, str(c.logical_type), c.converted_type, c.length) for c in columns]
            footers.append(str((types, (footer.metadata or {}).get(SPARK_SCHEMA))))
        yield pa.RecordBatch.from_pydict({"file": batch.column("file"), "footer": pa.array(footers, pa.string())})


def column_status(want: str | None, types: set[str | None]) -> tuple[str | None, str]:
    """The type to report for a column, given its types in all part files (None: absent), and its status."""
    if want is None:
        return min(types - {None}), "unexpected"
    if None in types:
        return None, "missing"
    wrong = types - {want}
    return (min(wrong), "mismatch") if wrong else (want, "ok")


def schema_report(spark: SparkSession, tables_dir: str,
                  tables: list[str] | None = None) -> list[tuple]:
    """Rows (table, column, declared, found, status) for every declared and stored column.

    Every part file counts: a column is "ok" only if all of them have it with the declared type.
    """
    rows = []
    for name in tables or WAREHOUSE_TABLES:
        declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[name].fields}
        found = [{f.name: f.dataType.simpleString() for f in s.fields}
                 for s in stored_schemas(spark, tables_dir, name)]
        for column in dict.fromkeys([*declared, *[c for types in found for c in types]]):
            want = declared.get(column)
            types = {t.get(column) for t in found} or {None}
            rows.append((name, column, want, *column_status(want, types)))
    return rows


def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema report as a DataFrame: one row per column."""
    return spark.createDataFrame(schema_report(spark, tables_dir), RESULT_SCHEMA)


def require_declared_schemas(spark: SparkSession, tables_dir: str, tables: list[str]) -> None:
    """Fail before reading when a table's stored columns or types are not as declared."""
    bad = [r for r in schema_report(spark, tables_dir, tables) if r[4] != "ok"]
    if bad:
        raise SchemaMismatch("; ".join(f"{t}.{c}: {s} (declared {d}, found {f})"
                                       for t, c, d, f, s in bad))
