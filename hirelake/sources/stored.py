"""Stored results: Parquet tables that Spark writes and names in its catalog.

A refresh replaces a table's rows; the table is back in the catalog once they are
written. A run stopped before that leaves the table missing, not half filled, and
the next run writes it again. Tables that only grow are appended to, or hold one
partition for each batch, so that a repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.session import dataset_slug, warehouse_root

#: Layers whose models have views under their own names; stored tables are called snapshots there.
WITH_VIEWS = ("staging", "marts", "analytics")


class CatalogConflict(Exception):
    """A managed table already holds the name a stored table or view needs."""


class StoredTables:
    """The tables stored for one landed dataset, by layer and name, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, tables_dir: str) -> StoredTables:
        return cls(spark, f"{warehouse_root(spark)}/{dataset_slug(tables_dir)}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace the table's rows and return their number. ``df`` must not read the table itself."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        published = f"{name}_snapshot" if layer in WITH_VIEWS else name
        clear_name(self.spark, layer, published, keep="EXTERNAL")
        rows = Observation()
        (df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("path", self.path(layer, name)).saveAsTable(f"`{layer}`.`{published}`"))
        return rows.get.get("rows", 0)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").parquet(self.path(layer, name))

    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: int) -> None:
        """Store a batch's rows, in place of those of an earlier attempt at the same batch."""
        df.write.mode("overwrite").parquet(f"{self.path(layer, name)}/batch_id={batch_id}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def read_or_empty(self, layer: str, name: str, schema: str) -> DataFrame:
        """The table's rows in the given columns; none if nothing has been stored."""
        if self.exists(layer, name):
            return self.spark.read.schema(schema).parquet(self.path(layer, name))
        return self.spark.createDataFrame([], schema)

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.read(layer, name)
            return True
        except AnalysisException:
            return False


def clear_name(spark: SparkSession, database: str, name: str, keep: str) -> None:
    """Make room for a view or external table called ``database.name``.

    Drops an existing view, or an external table (which only removes its
    catalog entry, never its files), unless it is already of kind ``keep``
    ("VIEW" or "EXTERNAL"). A managed table is never dropped, since dropping
    it would delete data.
    """
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return
    kind = spark.catalog.getTable(f"{database}.{name}").tableType
    if kind not in ("VIEW", "EXTERNAL"):
        raise CatalogConflict(f"{database}.{name} is a {kind.lower()} table; not replacing it")
    if kind != keep:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} `{database}`.`{name}`")
