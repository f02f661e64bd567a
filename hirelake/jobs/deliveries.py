"""Loads that keep what is sound in a delivery and set the rest aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.decisions import typed_decisions
from hirelake.plans.models import RAW, Models
from hirelake.plans.quarantine import split_records
from hirelake.schemas import LOAD_CONSTRAINTS
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables

ACCEPTED, REJECTED = "accepted", "rejected"


def raw_quarantine_load(spark: SparkSession, tables_dir: str, store: StoredTables | None = None) -> DataFrame:
    """Store the raw records that meet every constraint, and the others with their reasons.

    Returns one row per table, id and reason.
    """
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    models = Models(spark, tables_dir)
    accepted, rejected = split_records({n: models[n] for n in RAW})
    for layer, tables in ((ACCEPTED, accepted), (REJECTED, rejected)):
        for n, df in tables.items():
            store.write(df, layer, n)
    ids = {c.table: c.column for c in LOAD_CONSTRAINTS if c.kind == "primary_key"}
    found = [store.read(REJECTED, n).select(F.lit(n).alias("table_name"), F.col(ids[n]).alias("row_id"),
                                            F.explode("reasons").alias("reason")) for n in RAW]
    return reduce(DataFrame.unionByName, found).distinct()


def decision_delivery_load(spark: SparkSession, tables_dir: str, store: StoredTables | None = None) -> DataFrame:
    """Store the decision log as a typed table, and rows that can't be typed aside with their texts.

    Returns every decision with its typed columns and the names of those that failed.
    """
    require_declared_schemas(spark, tables_dir, ["application_decisions"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    decisions = typed_decisions(Models(spark, tables_dir)["application_decisions"])
    typed = decisions.select("decision_id", "app_id", "decision", "decided_on", "offered_salary", "response",
                             "failed_columns")
    store.write(typed.where(F.size("failed_columns") == 0).drop("failed_columns"), ACCEPTED, "application_decisions")
    store.write(decisions.where(F.size("failed_columns") > 0), REJECTED, "application_decisions")
    return (store.read(ACCEPTED, "application_decisions")
            .withColumn("failed_columns", F.array().cast("array<string>"))
            .unionByName(store.read(REJECTED, "application_decisions").select(*typed.columns))
            .select(*typed.columns))
