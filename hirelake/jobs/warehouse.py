"""Loading, refreshing and publishing the warehouse layers.

Results are stored in the tables of one landed dataset. Every job replaces
whole tables, so a rerun, also after a stop, stores the same contents again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans import alerts, data_tests, mart as mart_plans, reports
from hirelake.plans.constraints import load_constraint_violations
from hirelake.plans.models import ACTIVE, CUMULATIVE, MART, RAW, STAGING, Models
from hirelake.plans.views import VIEW_DEFINITIONS
from hirelake.schemas import SCHEMAS
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables, clear_name
from hirelake.sources.tables import Landing, table_path

AsOf = _dt.date | str | None

LOAD_SCHEMA = "table_name string, rows_read bigint, violations bigint, status string"
COUNT_SCHEMA = "relation_name string, row_count bigint"


def raw_warehouse_load(spark: SparkSession, tables_dir: str,
                       store: StoredTables | None = None) -> DataFrame:
    """Validate the three raw tables and store them only if no constraint is broken.

    Violations and row counts are computed before any write. When any constraint
    fails, nothing is written and the stored tables stay as they were.
    """
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    landing = Landing(spark, tables_dir)
    tables = {n: landing.read(n) for n in RAW}
    per_table = (load_constraint_violations(tables).groupBy("table_name")
                 .agg(F.sum("violations").cast("long").alias("violations")))
    counts = None
    for n, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(n))
        counts = c if counts is None else counts.unionByName(c)
    summary = {r["table_name"]: r for r in counts.join(per_table, "table_name").collect()}
    total = sum(r["violations"] for r in summary.values())
    status = "loaded" if total == 0 else "rejected"
    if status == "loaded":
        for n, df in tables.items():
            store.write(df, "raw", n)
    rows = [(n, summary[n]["rows_read"], summary[n]["violations"], status) for n in RAW]
    return spark.createDataFrame(rows, LOAD_SCHEMA)


def staging_refresh(spark: SparkSession, tables_dir: str,
                    store: StoredTables | None = None) -> DataFrame:
    """Store the three staging tables, replacing earlier contents."""
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    models = Models(spark, tables_dir)
    return spark.createDataFrame([(n, store.write(models[n], "staging", n)) for n in STAGING], COUNT_SCHEMA)


def hiring_mart_refresh(spark: SparkSession, tables_dir: str,
                        store: StoredTables | None = None) -> DataFrame:
    """Store the hiring mart (full refresh) and return the stored rows."""
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    store.write(Models(spark, tables_dir)[MART], "marts", MART)
    return store.read("marts", MART)


def register_raw_tables(spark: SparkSession, tables_dir: str, database: str = "landed") -> None:
    """Register the landed raw files in the catalog.

    They have a database of their own; ``raw`` holds only tables that passed
    validation. They are views because Spark lists a view's files on every
    read, while it remembers those of a table and would miss new ones.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in RAW:
        clear_name(spark, database, name, keep="VIEW")
        columns = ", ".join(f"`{f.name}`" for f in SCHEMAS[name].fields)
        path = table_path(tables_dir, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")


def publish_views(spark: SparkSession, raw_database: str = "landed") -> list[tuple[str, str]]:
    """Create or replace the six model views, one database per layer."""
    published = []
    for layer, name, body in VIEW_DEFINITIONS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        clear_name(spark, layer, name, keep="VIEW")
        spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {body.format(raw=raw_database)}")
        published.append((layer, name))
    return published


def layer_views_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six model views over the landed raw tables and count their rows."""
    require_declared_schemas(spark, tables_dir, RAW)
    register_raw_tables(spark, tables_dir)
    published = publish_views(spark)
    counts = None
    for layer, name in published:
        c = (spark.table(f"`{layer}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("relation_name"), "row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return spark.createDataFrame(counts.collect(), "layer string, relation_name string, row_count bigint")


FULL_RUN_LAYERS = {
    "stg_candidates": "staging", "stg_applications": "staging", "stg_interviews": "staging",
    MART: "marts", "quality_alerts": "analytics", "data_test_suite": "analytics",
    ACTIVE: "analytics", CUMULATIVE: "analytics",
}


def warehouse_full_run(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                       store: StoredTables | None = None) -> DataFrame:
    """Build and store staging, mart, alerts, tests and both reports.

    Each step reads the stored output of the step before it (the lineage
    is cut at every stored table). After a stop, a rerun stores all eight
    results again. Alerts and failing tests never stop the run.
    """
    require_declared_schemas(spark, tables_dir, RAW)
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    store = store or StoredTables.for_dataset(spark, tables_dir)
    version_models = Models(spark, tables_dir, as_of)
    rows = {}
    order = ["stg_candidates", "stg_applications", "stg_interviews", MART, "quality_alerts",
             "data_test_suite", ACTIVE, CUMULATIVE]

    def keep(name: str, df: DataFrame) -> DataFrame:
        rows[name] = store.write(df, FULL_RUN_LAYERS[name], name)
        stored = store.read(FULL_RUN_LAYERS[name], name)
        version_models.replace(name, stored)
        return stored

    for n in STAGING:
        keep(n, version_models[n])
    keep(MART, mart_plans.dm_hiring_process(version_models["stg_applications"],
                                            version_models["stg_candidates"],
                                            version_models["stg_interviews"]))
    keep("quality_alerts", alerts.quality_alerts(version_models["stg_candidates"],
                                                 version_models["stg_applications"],
                                                 version_models["stg_interviews"]))
    keep(ACTIVE, reports.monthly_active_applications(version_models["stg_applications"], as_of))
    keep(CUMULATIVE, reports.cumulative_hires_by_source(
        mart_plans.hires(version_models[MART], version_models["stg_interviews"])))
    keep("data_test_suite", data_tests.data_test_suite(spark, version_models))
    return spark.createDataFrame([(n, rows[n]) for n in order],
                                 "result_name string, row_count bigint")
