"""Staging layer: the raw tables as jobs downstream read them.

Candidates and applications pass through unchanged: repeats, nulls and
dangling keys stay, so checks can see them. Interviews lose repeated
entries: per (app_id, interview_date, outcome), with exact text comparison
and nulls grouping together, the record with the lowest interview_id (the
earliest recorded) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.operators.dedup import keep_first
from hirelake.schemas import APPLICATION_COLUMNS, CANDIDATE_COLUMNS, INTERVIEW_COLUMNS

INTERVIEW_KEY = ["app_id", "interview_date", "outcome"]


def stg_candidates(raw_candidates: DataFrame) -> DataFrame:
    return raw_candidates.select(*CANDIDATE_COLUMNS)


def stg_applications(raw_applications: DataFrame) -> DataFrame:
    return raw_applications.select(*APPLICATION_COLUMNS)


def stg_interviews(raw_interviews: DataFrame) -> DataFrame:
    """Lowest interview_id per (app_id, interview_date, outcome).

    Every other column is part of the key, so this is a plain
    ``min(interview_id)`` aggregate: skew-safe and order-independent.
    """
    return keep_first(raw_interviews.select(*INTERVIEW_COLUMNS), INTERVIEW_KEY, "interview_id")
