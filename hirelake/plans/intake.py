"""The candidate sign-up feed: typing, validation, id assignment, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import parse_iso_date
from hirelake.functions.text import name_key
from hirelake.operators.ids import sequential_ids
from hirelake.schemas import FULL_NAME_MAX, SOURCE_MAX

# Validation rules in the order they are checked; the first failing one is the reason.
REJECT_RULES = [
    ("null_name", lambda: F.col("full_name").isNull()),
    ("long_name", lambda: F.char_length("full_name") > FULL_NAME_MAX),
    ("null_source", lambda: F.col("source").isNull()),
    ("long_source", lambda: F.char_length("source") > SOURCE_MAX),
    ("bad_date", lambda: F.col("profile_created_date").isNull()),
]

CONFORMED_COLUMNS = ["intake_id", "received_at", "full_name", "source",
                     "profile_created_date", "reject_reason"]


def conform_intake(intake: DataFrame) -> DataFrame:
    """Typed sign-ups: parsed profile date and the first failing rule, if any."""
    typed = intake.withColumn("profile_created_date", parse_iso_date(F.col("profile_created")))
    reason = None
    for label, rule in REJECT_RULES:
        cond = F.coalesce(rule(), F.lit(False))
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return typed.withColumn("reject_reason", reason).select(*CONFORMED_COLUMNS)


def accepted_signups(conformed: DataFrame) -> DataFrame:
    """One row per accepted intake_id (repeated deliveries collapse)."""
    return conformed.where(F.col("reject_reason").isNull()).dropDuplicates(["intake_id"])


def max_candidate_id(candidates: DataFrame) -> int:
    """The largest candidate_id, 0 when there is none (one scalar from an aggregate)."""
    return candidates.agg(F.coalesce(F.max("candidate_id"), F.lit(0).cast("long"))).first()[0]


def assign_candidate_ids(accepted: DataFrame, candidates: DataFrame) -> DataFrame:
    """New candidate ids above every existing id, in order of (received_at, intake_id)."""
    base = max_candidate_id(candidates)
    return sequential_ids(accepted, ["received_at", "intake_id"], F.lit(base).cast("long"),
                          "candidate_id")


def intake_duplicate_signups(intake: DataFrame) -> DataFrame:
    """Name keys shared by two or more distinct intake ids."""
    one = intake.dropDuplicates(["intake_id"]).where(F.col("full_name").isNotNull())
    keyed = one.select(name_key("full_name").alias("name_key"), "received_at")
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("signups"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("signups") >= 2))
