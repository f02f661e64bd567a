"""The hiring mart and the rule of hires.

``dm_hiring_process`` has one row per pair of a staged application and a
staged candidate with the same candidate_id, the application's days to
decision and its number of passed interviews. A hire is a decided mart row
whose application never received an interview with outcome exactly
'Rejected', on any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.schemas import PASSED, REJECTED

MART_COLUMNS = ["app_id", "candidate_id", "full_name", "source", "role_level", "applied_date",
                "decision_date", "expected_salary", "time_to_decision_days",
                "passed_interviews_count"]


def passed_interview_counts(stg_interviews: DataFrame) -> DataFrame:
    """Passed interviews per app_id among staged interviews (null app_id is one group)."""
    return (stg_interviews.groupBy("app_id")
            .agg(F.count_if(F.col("outcome") == PASSED).cast("long").alias("passed_interviews_count")))


def rejected_app_ids(interviews: DataFrame) -> DataFrame:
    """Distinct app_ids with at least one interview whose outcome is exactly 'Rejected'.

    Deduplication never removes the last record of an (app_id, outcome)
    pair, so raw and staged interviews give the same set; the filter is
    pushed into the scan and the distinct is partially aggregated, so a hot
    application is collapsed before the shuffle.
    """
    return (interviews.where(F.col("outcome") == REJECTED)
            .where(F.col("app_id").isNotNull())
            .select("app_id").distinct())


def dm_hiring_process(stg_applications: DataFrame, stg_candidates: DataFrame,
                      stg_interviews: DataFrame) -> DataFrame:
    """One row per matching (application, candidate) pair, with derived measures.

    The passed counts are aggregated before the join, so the join sees one
    row per application; other interviews are left out before they are shuffled. Candidate and count sides are never force-broadcast:
    both grow with the data; adaptive execution broadcasts them only when
    their measured size is small, and splits a candidate holding many
    applications into several join tasks.
    """
    apps = stg_applications.where(F.col("candidate_id").isNotNull())
    cands = stg_candidates.select("candidate_id", "full_name", "source").where(
        F.col("candidate_id").isNotNull())
    counts = passed_interview_counts(stg_interviews.where(F.col("app_id").isNotNull() & (F.col("outcome") == PASSED)))
    joined = apps.join(cands, "candidate_id", "inner").join(counts, "app_id", "left")
    return joined.select(
        "app_id", "candidate_id", "full_name", "source", "role_level", "applied_date",
        "decision_date", "expected_salary",
        F.datediff("decision_date", "applied_date").alias("time_to_decision_days"),
        F.coalesce(F.col("passed_interviews_count"), F.lit(0).cast("long"))
        .alias("passed_interviews_count"))


def with_hire_flag(mart: DataFrame, interviews: DataFrame, name: str = "is_hire") -> DataFrame:
    """Mark each mart row as a hire (decided, no rejection) or not.

    Written as a left join to the distinct rejected app_ids rather than an
    anti-join so both hires and non-hires stay available to reports.
    """
    rej = rejected_app_ids(interviews).withColumn("__rejected", F.lit(True))
    return (mart.join(rej, "app_id", "left")
            .withColumn(name, F.col("decision_date").isNotNull() & F.col("__rejected").isNull())
            .drop("__rejected"))


def hires(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    """Hired applications: decided mart rows with no 'Rejected' interview."""
    decided = mart.where(F.col("decision_date").isNotNull())
    return (decided.join(rejected_app_ids(interviews), "app_id", "left_anti")
            .select("app_id", "source", "decision_date"))
