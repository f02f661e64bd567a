"""The streaming jobs as functions of (spark, tables_dir).

Each job streams a landed feed with ``trigger(availableNow=True)``: it
processes everything available in micro-batches and stops; run again, it
resumes from its checkpoint and processes only new files. Results are
returned by reading the stored tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.models import Models
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables
from hirelake.sources.streams import read_landed_stream
from hirelake.streaming.changes import StreamedApplications
from hirelake.streaming.intake import StreamedIntake
from hirelake.streaming.interviews import InterviewAlerts, InterviewStaging
from hirelake.streaming.runner import checkpoint_location, run_available


def stored_or_landed_applications(spark: SparkSession, tables_dir: str,
                                  store: StoredTables) -> DataFrame:
    """The stored staging applications if a refresh has stored them, else the landed ones."""
    if store.exists("staging", "stg_applications"):
        return store.read("staging", "stg_applications")
    return Models(spark, tables_dir)["stg_applications"]


def interviews_stream_dedup(spark: SparkSession, tables_dir: str,
                            store: StoredTables | None = None) -> DataFrame:
    require_declared_schemas(spark, tables_dir, ["raw_interviews"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    staging = InterviewStaging(store)
    run_available(read_landed_stream(spark, tables_dir, "raw_interviews"), staging.apply_batch,
                  checkpoint_location(store.root, "interviews_dedup"))
    return staging.read()


def interview_alerts_stream(spark: SparkSession, tables_dir: str,
                            store: StoredTables | None = None) -> DataFrame:
    require_declared_schemas(spark, tables_dir, ["raw_applications", "raw_interviews"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    apps = stored_or_landed_applications(spark, tables_dir, store)
    job = InterviewAlerts(store, apps)
    run_available(read_landed_stream(spark, tables_dir, "raw_interviews"), job.apply_batch,
                  checkpoint_location(store.root, "interview_alerts"))
    return job.read()


def application_changes_stream_merge(spark: SparkSession, tables_dir: str,
                                     store: StoredTables | None = None) -> DataFrame:
    require_declared_schemas(spark, tables_dir, ["raw_applications", "application_changes"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    job = StreamedApplications(store, Models(spark, tables_dir)["raw_applications"])
    run_available(read_landed_stream(spark, tables_dir, "application_changes"), job.apply_batch,
                  checkpoint_location(store.root, "application_changes"))
    return job.refresh()


def candidate_intake_stream_append(spark: SparkSession, tables_dir: str,
                                   store: StoredTables | None = None) -> DataFrame:
    require_declared_schemas(spark, tables_dir, ["raw_candidates", "candidate_intake"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    job = StreamedIntake(store, Models(spark, tables_dir)["raw_candidates"])
    run_available(read_landed_stream(spark, tables_dir, "candidate_intake"), job.apply_batch,
                  checkpoint_location(store.root, "candidate_intake"))
    return job.read()
