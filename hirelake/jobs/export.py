"""Monthly reports as text files for readers outside the warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.ids import sequential_ids
from hirelake.plans.models import ACTIVE, CUMULATIVE, RAW, Models
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables


def export_path(store: StoredTables, report: str) -> str:
    return f"{store.root}/exports/{report}.csv"


def write_text(rows: DataFrame, path: str) -> None:
    """Write rows in ``row_no`` order to one text file, column names first, in place of an earlier one.

    Only for reports: one task writes the file.
    """
    (rows.repartition(1).sortWithinPartitions("row_no").drop("row_no").write.mode("overwrite")
     .option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def report_export(spark: SparkSession, tables_dir: str, as_of: _dt.date | str | None = None,
                  store: StoredTables | None = None) -> DataFrame:
    """Write both monthly reports in reading order and return their rows, numbered in that order.

    Active applications are ordered by month, hires by source (unknown last) and month.
    """
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    models = Models(spark, tables_dir, as_of)
    active = sequential_ids(models[ACTIVE], ["report_month"], F.lit(0), "row_no")
    hires = sequential_ids(models[CUMULATIVE].withColumn("_unknown", F.col("source").isNull()),
                           ["_unknown", "source", "hire_month"], F.lit(0), "row_no").drop("_unknown")
    write_text(active, export_path(store, ACTIVE))
    write_text(hires, export_path(store, CUMULATIVE))
    both = (active.withColumnRenamed("report_month", "month").withColumn("report_name", F.lit(ACTIVE))
            .unionByName(hires.withColumnRenamed("hire_month", "month").withColumn("report_name", F.lit(CUMULATIVE)),
                         allowMissingColumns=True))
    return both.select("report_name", "row_no", "source", "month", "active_application_count", "monthly_hires",
                       "cumulative_hires")
