"""Streaming interview staging and interview-before-application alerts.

Every batch of raw records is reduced to its earliest record per application,
date and outcome and stored in a partition of its own; readers reduce the batches
once more. Taking a minimum twice changes nothing, so a repeated batch is
harmless, and a later-recorded duplicate that arrives first gives way when the
original arrives. An alert on such a duplicate gives way in the same manner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.dedup import keep_first
from hirelake.plans import alerts as alert_plans
from hirelake.plans.staging import INTERVIEW_KEY
from hirelake.schemas import INTERVIEW_COLUMNS
from hirelake.sources.stored import StoredTables

LAYER, STAGED, ALERTS = "streams", "stg_interviews", "interview_alerts"
STAGED_SCHEMA = "interview_id bigint, app_id bigint, interview_date date, outcome string"
ALERT_COLUMNS = ["check_name", "interview_id", "app_id", "interview_date", "applied_date"]
ALERT_SCHEMA = ("check_name string, interview_id bigint, app_id bigint, interview_date date, "
                "applied_date date, outcome string, batch_id int")


class InterviewStaging:
    """Stored staged interviews fed by a stream of raw interview records."""

    def __init__(self, store: StoredTables):
        self.store = store

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write_batch(keep_first(batch.select(*INTERVIEW_COLUMNS), INTERVIEW_KEY, "interview_id"), LAYER, STAGED, batch_id)

    def read(self) -> DataFrame:
        batches = self.store.read_or_empty(LAYER, STAGED, STAGED_SCHEMA)
        return keep_first(batches, INTERVIEW_KEY, "interview_id").select(*INTERVIEW_COLUMNS)


class InterviewAlerts:
    """Stored interview-before-application alerts fed by a stream of raw interviews."""

    def __init__(self, store: StoredTables, applications: DataFrame):
        self.store = store
        self.applications = applications

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = keep_first(batch.select(*INTERVIEW_COLUMNS), INTERVIEW_KEY, "interview_id").where("app_id IS NOT NULL")
        found = (staged.join(self.applications.select("app_id", "applied_date"), "app_id")
                 .where("interview_date < applied_date")
                 .withColumn("check_name", F.lit(alert_plans.INTERVIEW_BEFORE_APPLICATION)))
        self.store.write_batch(found.select(*ALERT_COLUMNS, "outcome"), LAYER, ALERTS, batch_id)

    def read(self) -> DataFrame:
        """The alerts of each key's earliest record, from the last batch that brought it."""
        alerts = self.store.read_or_empty(LAYER, ALERTS, ALERT_SCHEMA)
        first = alerts.groupBy(*INTERVIEW_KEY).agg(F.min(F.struct("interview_id", (-F.col("batch_id")).alias("latest"))).alias("first"))
        first = first.select("first.interview_id", (-F.col("first.latest")).alias("batch_id"))
        return alerts.join(first, ["interview_id", "batch_id"], "left_semi").select(*ALERT_COLUMNS)
