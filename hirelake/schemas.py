"""Declared schemas, constraints and value domains of the landed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("profile_created_date", T.DateType()),
])

RAW_APPLICATIONS = T.StructType([
    T.StructField("app_id", T.LongType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("role_level", T.StringType()),
    T.StructField("applied_date", T.DateType()),
    T.StructField("decision_date", T.DateType()),
    T.StructField("expected_salary", T.DecimalType(12, 2)),
])

RAW_INTERVIEWS = T.StructType([
    T.StructField("interview_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("interview_date", T.DateType()),
    T.StructField("outcome", T.StringType()),
])

APPLICATION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("candidate_id", T.LongType()),
    T.StructField("role_level", T.StringType()),
    T.StructField("applied_date", T.DateType()),
    T.StructField("decision_date", T.DateType()),
    T.StructField("expected_salary", T.DecimalType(12, 2)),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CANDIDATE_INTAKE = T.StructType([
    T.StructField("intake_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("profile_created", T.StringType()),
])

INTERVIEW_PANELS = T.StructType([
    T.StructField("interview_id", T.LongType()),
    T.StructField("interviewer_id", T.LongType()),
])

APPLICATION_DECISIONS = T.StructType([
    T.StructField("decision_id", T.LongType()),
    T.StructField("app_id", T.LongType()),
    T.StructField("decision", T.StringType()),
    T.StructField("decided_on", T.StringType()),
    T.StructField("offered_salary", T.StringType()),
    T.StructField("response", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "raw_candidates": RAW_CANDIDATES,
    "raw_applications": RAW_APPLICATIONS,
    "raw_interviews": RAW_INTERVIEWS,
    "application_changes": APPLICATION_CHANGES,
    "candidate_intake": CANDIDATE_INTAKE,
    "interview_panels": INTERVIEW_PANELS,
    "application_decisions": APPLICATION_DECISIONS,
}

# Tables of the warehouse itself; the others are optional deliveries that only their own reports read.
WAREHOUSE_TABLES = ["raw_candidates", "raw_applications", "raw_interviews", "application_changes",
                    "candidate_intake"]

APPLICATION_COLUMNS = [f.name for f in RAW_APPLICATIONS.fields]
CANDIDATE_COLUMNS = [f.name for f in RAW_CANDIDATES.fields]
INTERVIEW_COLUMNS = [f.name for f in RAW_INTERVIEWS.fields]
# The row image a change carries: every application column after app_id.
CHANGE_IMAGE_COLUMNS = APPLICATION_COLUMNS[1:]

# Accepted values of the two checked domains.
SOURCE_VALUES = ["LinkedIn", "Referral", "Career Page"]
OUTCOME_VALUES = ["Passed", "Rejected", "No Show"]
# Conventional role levels; never enforced.
ROLE_LEVEL_VALUES = ["Junior", "Senior", "Executive"]

PASSED = "Passed"
REJECTED = "Rejected"
NO_SHOW = "No Show"

OFFER = "offer"
ACCEPTED = "accepted"
DECLINED = "declined"


@dataclass(frozen=True)
class Constraint:
    """A constraint a constrained load of a raw table would enforce."""

    table: str
    kind: str            # primary_key, not_null, foreign_key, max_length
    column: str
    limit: int | None = None
    parent_table: str | None = None
    parent_column: str | None = None


# Constraints of the raw tables, in declaration order.
LOAD_CONSTRAINTS: list[Constraint] = [
    Constraint("raw_candidates", "primary_key", "candidate_id"),
    Constraint("raw_candidates", "not_null", "full_name"),
    Constraint("raw_candidates", "not_null", "source"),
    Constraint("raw_candidates", "not_null", "profile_created_date"),
    Constraint("raw_candidates", "max_length", "full_name", limit=150),
    Constraint("raw_candidates", "max_length", "source", limit=50),
    Constraint("raw_applications", "primary_key", "app_id"),
    Constraint("raw_applications", "not_null", "candidate_id"),
    Constraint("raw_applications", "not_null", "role_level"),
    Constraint("raw_applications", "not_null", "applied_date"),
    Constraint("raw_applications", "not_null", "expected_salary"),
    Constraint("raw_applications", "foreign_key", "candidate_id",
               parent_table="raw_candidates", parent_column="candidate_id"),
    Constraint("raw_applications", "max_length", "role_level", limit=30),
    Constraint("raw_interviews", "primary_key", "interview_id"),
    Constraint("raw_interviews", "not_null", "app_id"),
    Constraint("raw_interviews", "not_null", "interview_date"),
    Constraint("raw_interviews", "not_null", "outcome"),
    Constraint("raw_interviews", "foreign_key", "app_id",
               parent_table="raw_applications", parent_column="app_id"),
    Constraint("raw_interviews", "max_length", "outcome", limit=20),
]

# Length limits of the intake feed, the same as the candidate table's.
FULL_NAME_MAX = 150
SOURCE_MAX = 50
