"""The four data-quality alerts over the staging layer.

Alerts return the offending records and never remove them from any other
result: an early interview still counts as passed in the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVIEW_BEFORE_APPLICATION = "Interview before application"
DECISION_BEFORE_APPLICATION = "Decision before application"
ORPHAN_INTERVIEW = "Orphan interview"
ORPHAN_APPLICATION = "Orphan application"

ALERT_COLUMNS = [("check_name", "string"), ("interview_id", "bigint"), ("app_id", "bigint"),
                 ("candidate_id", "bigint"), ("interview_date", "date"),
                 ("applied_date", "date"), ("decision_date", "date")]


def interview_before_application(stg_interviews: DataFrame, stg_applications: DataFrame) -> DataFrame:
    """Staged interviews dated strictly before their application's applied date.

    An inner equi-join on app_id: the application side holds one row per
    application (or a few copies), so a hot application only enlarges the
    interview side, which adaptive skew handling splits across tasks.
    """
    i = stg_interviews.where(F.col("app_id").isNotNull()).select(
        "interview_id", "app_id", "interview_date")
    a = stg_applications.where(F.col("app_id").isNotNull()).select("app_id", "applied_date")
    return (i.join(a, "app_id").where(F.col("interview_date") < F.col("applied_date"))
            .select(F.lit(INTERVIEW_BEFORE_APPLICATION).alias("check_name"),
                    "interview_id", "app_id", "interview_date", "applied_date"))


def decision_before_application(stg_applications: DataFrame) -> DataFrame:
    return (stg_applications.where(F.col("decision_date") < F.col("applied_date"))
            .select(F.lit(DECISION_BEFORE_APPLICATION).alias("check_name"),
                    "app_id", "applied_date", "decision_date"))


def orphan_interviews(stg_interviews: DataFrame, stg_applications: DataFrame) -> DataFrame:
    """Interviews whose app_id matches no application; a null app_id always does."""
    parents = stg_applications.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    return (stg_interviews.join(parents, "app_id", "left_anti")
            .select(F.lit(ORPHAN_INTERVIEW).alias("check_name"), "interview_id", "app_id"))


def orphan_applications(stg_applications: DataFrame, stg_candidates: DataFrame) -> DataFrame:
    """Applications whose candidate_id matches no candidate; a null one always does."""
    parents = (stg_candidates.select("candidate_id").where(F.col("candidate_id").isNotNull())
               .distinct())
    return (stg_applications.join(parents, "candidate_id", "left_anti")
            .select(F.lit(ORPHAN_APPLICATION).alias("check_name"), "app_id", "candidate_id"))


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                       for c, t in ALERT_COLUMNS])


def quality_alerts(stg_candidates: DataFrame, stg_applications: DataFrame,
                   stg_interviews: DataFrame) -> DataFrame:
    """All four alerts in one result; columns an alert does not set are null.

    Two joins produce all four: interviews left-joined to applications give
    the early-interview alerts (matched rows) and the orphan interviews
    (unmatched rows); applications left-joined to the distinct candidate ids
    give the orphan applications and, from the same rows, the decisions
    before applying. Each table is read once and the interviews are
    shuffled once.
    """
    apps = (stg_applications.where(F.col("app_id").isNotNull())
            .select("app_id", "applied_date", F.lit(True).alias("__matched")))
    ints = stg_interviews.select("interview_id", "app_id", "interview_date").join(
        apps, "app_id", "left")
    interview_alerts = ints.where(F.col("__matched").isNull() | (
        F.col("interview_date") < F.col("applied_date"))).select(
        F.when(F.col("__matched"), F.lit(INTERVIEW_BEFORE_APPLICATION))
        .otherwise(F.lit(ORPHAN_INTERVIEW)).alias("check_name"),
        "interview_id", "app_id", F.lit(None).cast("bigint").alias("candidate_id"),
        F.when(F.col("__matched"), F.col("interview_date")).alias("interview_date"),
        F.when(F.col("__matched"), F.col("applied_date")).alias("applied_date"),
        F.lit(None).cast("date").alias("decision_date"))
    cands = (stg_candidates.select("candidate_id").where(F.col("candidate_id").isNotNull())
             .distinct().withColumn("__known", F.lit(True)))
    app_rows = stg_applications.select("app_id", "candidate_id", "applied_date",
                                       "decision_date").join(cands, "candidate_id", "left")
    flagged = app_rows.select(
        "app_id", "candidate_id", "applied_date", "decision_date",
        F.explode(F.array_compact(F.array(
            F.when(F.col("decision_date") < F.col("applied_date"),
                   F.lit(DECISION_BEFORE_APPLICATION)),
            F.when(F.col("__known").isNull(), F.lit(ORPHAN_APPLICATION))))).alias("check_name"))
    application_alerts = flagged.select(
        "check_name", F.lit(None).cast("bigint").alias("interview_id"), "app_id",
        F.when(F.col("check_name") == ORPHAN_APPLICATION, F.col("candidate_id")).alias("candidate_id"),
        F.lit(None).cast("date").alias("interview_date"),
        F.when(F.col("check_name") == DECISION_BEFORE_APPLICATION, F.col("applied_date"))
        .alias("applied_date"),
        F.when(F.col("check_name") == DECISION_BEFORE_APPLICATION, F.col("decision_date"))
        .alias("decision_date"))
    return _conform(interview_alerts).unionByName(_conform(application_alerts))
