"""The hiring mart for readers outside recruiting: nobody in it can be told from fewer than k people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns that others may know of a candidate.
GROUP = ["source", "role_level", "applied_year", "salary_from"]


def anonymous_rows(mart: DataFrame, hires: DataFrame, k: int = 5) -> DataFrame:
    """The mart without names and ids, in coarser values, less all groups with fewer than ``k`` different candidates."""
    hired = hires.select("app_id").distinct().withColumn("hired", F.lit(True))
    rows = mart.join(hired, "app_id", "left").select(
        "candidate_id", "source", "role_level", F.year("applied_date").alias("applied_year"),
        (F.floor(F.col("expected_salary") / 10_000) * 10_000).cast("long").alias("salary_from"),
        "time_to_decision_days", "passed_interviews_count", F.coalesce("hired", F.lit(False)).alias("hired"))
    # Distinct candidates first, so that one with very many applications is a single row of the count.
    people = rows.select(*GROUP, "candidate_id").distinct().groupBy(*GROUP).agg(F.count("*").alias("people"))
    large = people.where(F.col("people") >= k).select(*(F.col(c).alias(f"_{c}") for c in GROUP))
    same = [rows[c].eqNullSafe(large[f"_{c}"]) for c in GROUP]
    return rows.join(large, same, "left_semi").drop("candidate_id")
