"""Applying the application change feed to stored tables.

``application_changes_merge`` replaces the stored applications table with
the merged state. ``incremental_mart_refresh`` keeps a stored mart current
by joining only the applications that new records are about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans import changes as change_plans
from hirelake.plans import mart as mart_plans
from hirelake.plans import staging
from hirelake.plans.models import RAW, Models
from hirelake.session import checkpoint_root
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables
from hirelake.sources.streams import read_landed_stream
from hirelake.streaming.runner import checkpoint_location, run_available

MERGED = ("staging", "applications_current")
INCREMENTAL_MART = ("marts", "incremental_hiring_mart")


def application_changes_merge(spark: SparkSession, tables_dir: str,
                              store: StoredTables | None = None) -> DataFrame:
    """Merge the feed into the applications and store the result, replacing the old table.

    The merge starts from the landed applications every time, so a rerun
    on the same feed stores the same rows.
    """
    require_declared_schemas(spark, tables_dir, ["raw_applications", "application_changes"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    m = Models(spark, tables_dir)
    store.write(change_plans.merge_changes(m["raw_applications"], m["application_changes"]), *MERGED)
    return store.read(*MERGED)


def new_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stream of (app_id, candidate_id): whom the records of files not read before are about."""
    about = None
    for name in [*RAW, "application_changes"]:
        key = "candidate_id" if name == "raw_candidates" else "app_id"
        rows = read_landed_stream(spark, tables_dir, name)
        rows = rows.select(*(F.col(c) if c == key else F.lit(None).cast("long").alias(c) for c in ("app_id", "candidate_id")))
        about = rows if about is None else about.unionByName(rows)
    return about


def refresh_applications(store: StoredTables, models: Models, keys: DataFrame, batch_id: int) -> None:
    """Build the mart rows of the applications that the keys concern, as a batch of the stored mart.

    A candidate concerns all applications that ever named them. An application
    without a row in the mart any more is stored with nulls.
    """
    checkpoint_root(store.spark)
    applications, changes = models["raw_applications"], models["application_changes"]
    named = applications.select("app_id", "candidate_id").unionByName(changes.select("app_id", "candidate_id"))
    ids = (named.join(keys.select("candidate_id").distinct(), "candidate_id", "left_semi").select("app_id")
           .unionByName(keys.select("app_id").where("app_id IS NOT NULL")).distinct().checkpoint())
    concerned = lambda rows: rows.join(ids, "app_id", "left_semi")
    fresh = mart_plans.dm_hiring_process(
        change_plans.merge_changes(concerned(applications), concerned(changes)),
        models["stg_candidates"], staging.stg_interviews(concerned(models["raw_interviews"])))
    store.write_batch(ids.join(fresh, "app_id", "left"), *INCREMENTAL_MART, batch_id)


def read_incremental_mart(store: StoredTables) -> DataFrame:
    """The mart as its batches leave it: of each application, the rows of its last batch."""
    batches = store.read(*INCREMENTAL_MART)
    last = batches.groupBy("app_id").agg(F.max("batch_id").alias("batch_id"))
    return (batches.join(last, ["app_id", "batch_id"]).where("candidate_id IS NOT NULL")
            .select(*mart_plans.MART_COLUMNS))


def incremental_mart_refresh(spark: SparkSession, tables_dir: str,
                             store: StoredTables | None = None) -> DataFrame:
    """Bring the stored mart up to date with the records that landed since the last run.

    Spark's stream progress tells which files are new. The first run builds the whole
    mart; a run without new files changes nothing; a stopped run's batch is repeated.
    """
    require_declared_schemas(spark, tables_dir, [*RAW, "application_changes"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    models = Models(spark, tables_dir)
    run_available(new_keys(spark, tables_dir), lambda keys, batch_id: refresh_applications(store, models, keys, batch_id),
                  checkpoint_location(store.root, "incremental_mart"))
    return read_incremental_mart(store)
