"""Jobs that store derived tables beside the warehouse's own: timelines, repaired staging, anonymous rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import process, release, repair, staging
from hirelake.plans.models import MART, RAW, Models
from hirelake.session import checkpoint_root
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables

TIMELINE = ("process", "application_timeline")
RELEASE = ("release", MART)
REPAIRED = "repaired"


def process_transitions(spark: SparkSession, tables_dir: str, store: StoredTables | None = None) -> DataFrame:
    """Store every application's timeline, and count which step follows which."""
    require_declared_schemas(spark, tables_dir, ["raw_applications", "raw_interviews"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    m = Models(spark, tables_dir)
    store.write(process.application_timeline(m["stg_applications"], m["stg_interviews"]), *TIMELINE)
    return process.process_transitions(store.read(*TIMELINE))


def staging_value_repair(spark: SparkSession, tables_dir: str, store: StoredTables | None = None) -> DataFrame:
    """Store the staging tables with misspelt values repaired, and return what was misspelt.

    Interviews that the repair makes repeats are removed like other repeats.
    """
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    checkpoint_root(spark)
    m = Models(spark, tables_dir)
    raw = {n: m[n] for n in RAW}
    repairs = repair.value_repairs(raw).checkpoint()
    tables = repair.repaired(raw, repairs)
    store.write(staging.stg_candidates(tables["raw_candidates"]), REPAIRED, "stg_candidates")
    store.write(staging.stg_applications(tables["raw_applications"]), REPAIRED, "stg_applications")
    store.write(staging.stg_interviews(tables["raw_interviews"]), REPAIRED, "stg_interviews")
    return repairs


def mart_anonymous_release(spark: SparkSession, tables_dir: str, k: int = 5, store: StoredTables | None = None) -> DataFrame:
    """Store the rows of the mart that can be shown outside recruiting, in place of an earlier release."""
    require_declared_schemas(spark, tables_dir, RAW)
    store = store or StoredTables.for_dataset(spark, tables_dir)
    m = Models(spark, tables_dir)
    store.write(release.anonymous_rows(m[MART], m["hires"], k), *RELEASE)
    return store.read(*RELEASE)
