"""Appending accepted candidate sign-ups to the candidate table, once each.

Appended candidates are stored as an appended table that keeps each
row's intake_id, so the table itself records which submissions have been
appended and with which candidate_id. A run appends only submissions not
yet recorded, numbering them above every existing candidate id, so a rerun,
also after a stop, leaves every submission appended exactly once.

The batch job and the stream append to the same table and take ids from it.
Run one of them at a time: two runs at once could hand out the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans import intake as intake_plans
from hirelake.plans.models import Models
from hirelake.sources.schema_check import require_declared_schemas
from hirelake.sources.stored import StoredTables
from hirelake.operators.ids import sequential_ids

APPENDED_SCHEMA = ("intake_id bigint, candidate_id bigint, full_name string, source string, "
                   "profile_created_date date")
REJECTED_SCHEMA = "intake_id bigint, received_at timestamp, reject_reason string"
LAYER = "intake"


def appended_candidates(store: StoredTables) -> DataFrame:
    return store.read_or_empty(LAYER, "appended_candidates", APPENDED_SCHEMA)


def rejected_signups(store: StoredTables) -> DataFrame:
    return store.read_or_empty(LAYER, "rejected_signups", REJECTED_SCHEMA)


def candidate_table(spark: SparkSession, tables_dir: str,
                    store: StoredTables | None = None) -> DataFrame:
    """The candidate table: landed candidates plus every appended sign-up."""
    store = store or StoredTables.for_dataset(spark, tables_dir)
    m = Models(spark, tables_dir)
    return m["raw_candidates"].unionByName(appended_candidates(store).drop("intake_id"))


def append_signups(store: StoredTables, candidates: DataFrame, signups: DataFrame) -> None:
    """Append the accepted sign-ups not yet recorded; record the rejected ones with their reason."""
    conformed = intake_plans.conform_intake(signups)
    done = appended_candidates(store)
    new = (intake_plans.accepted_signups(conformed)
           .join(done.select("intake_id"), "intake_id", "left_anti"))
    if not new.isEmpty():
        ids = candidates.select("candidate_id").unionByName(done.select("candidate_id"))
        base = intake_plans.max_candidate_id(ids)
        numbered = sequential_ids(new, ["received_at", "intake_id"], F.lit(base).cast("long"),
                                  "candidate_id")
        store.append(numbered.select("intake_id", "candidate_id", "full_name", "source",
                                     "profile_created_date"), LAYER, "appended_candidates")
    rejected = (conformed.where(F.col("reject_reason").isNotNull()).dropDuplicates(["intake_id"])
                .select("intake_id", "received_at", "reject_reason")
                .join(rejected_signups(store).select("intake_id"), "intake_id", "left_anti"))
    if not rejected.isEmpty():
        store.append(rejected, LAYER, "rejected_signups")


def candidate_intake_append(spark: SparkSession, tables_dir: str,
                            store: StoredTables | None = None) -> DataFrame:
    """Append accepted sign-ups not yet appended; return the rows this intake appended."""
    require_declared_schemas(spark, tables_dir, ["candidate_intake", "raw_candidates"])
    store = store or StoredTables.for_dataset(spark, tables_dir)
    m = Models(spark, tables_dir)
    append_signups(store, m["raw_candidates"], m["candidate_intake"])
    ours = m["candidate_intake"].select("intake_id")
    return (appended_candidates(store).join(ours, "intake_id", "left_semi")
            .select("candidate_id", "full_name", "source", "profile_created_date"))
