"""Audits of the raw deliveries: repeated interview keys and conflicting profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.quality import duplicate_keys
from hirelake.plans.staging import INTERVIEW_KEY
from hirelake.schemas import CANDIDATE_COLUMNS


def raw_interview_duplicate_keys(raw_interviews: DataFrame) -> DataFrame:
    """Interview keys recorded more than once, with their row counts."""
    return duplicate_keys(raw_interviews, INTERVIEW_KEY, "cnt")


def interview_dedup_audit(raw_interviews: DataFrame) -> DataFrame:
    """Per repeated interview key: the id staging keeps and what it removes.

    Rows are first reduced to one per (key, interview_id) with their count,
    so identical re-deliveries and distinct later ids are both visible, then
    to one row per key.
    """
    per_id = (raw_interviews.groupBy(*INTERVIEW_KEY, "interview_id")
              .agg(F.count(F.lit(1)).alias("__n")))
    per_key = (per_id.groupBy(*INTERVIEW_KEY)
               .agg(F.sum("__n").cast("long").alias("__rows"),
                    F.min("interview_id").alias("kept_interview_id"),
                    F.count("interview_id").alias("__ids")))
    return (per_key.where(F.col("__rows") > 1)
            .select(*INTERVIEW_KEY, "kept_interview_id",
                    (F.col("__rows") - 1).alias("removed_rows"),
                    (F.col("__ids") - 1).cast("long").alias("removed_ids")))


def conflicting_candidate_profiles(raw_candidates: DataFrame) -> DataFrame:
    """Candidate ids delivered with two or more different profiles."""
    versions = (raw_candidates.groupBy(*CANDIDATE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("__n")))
    return (versions.groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("__n").cast("long").alias("raw_rows"))
            .where(F.col("versions") >= 2))
