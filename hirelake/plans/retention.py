"""Candidates whose personal data may no longer be kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inactive_candidates(candidates: DataFrame, applications: DataFrame, interviews: DataFrame,
                        cutoff: Column) -> DataFrame:
    """Candidates without an open application whose latest date is before ``cutoff``.

    Dates are those of their profiles, applications, decisions and interviews;
    null dates count for nothing. Each side is aggregated before it is joined.
    """
    held = (interviews.where(F.col("app_id").isNotNull()).groupBy("app_id")
            .agg(F.max("interview_date").alias("_held")))
    applied = (applications.where(F.col("candidate_id").isNotNull()).join(held, "app_id", "left")
               .groupBy("candidate_id")
               .agg(F.greatest(F.max("applied_date"), F.max("decision_date"), F.max("_held")).alias("_applied"),
                    F.bool_or(F.col("decision_date").isNull()).alias("_open")))
    profiles = candidates.groupBy("candidate_id").agg(F.max("profile_created_date").alias("_profile"))
    return (profiles.join(applied, "candidate_id", "left")
            .where(~F.coalesce("_open", F.lit(False)))
            .select("candidate_id", F.greatest("_profile", "_applied").alias("last_activity_date"))
            .where(F.col("last_activity_date") < cutoff))
