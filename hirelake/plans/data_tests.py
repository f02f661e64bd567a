"""The project's declared data tests and the suite that grades them.

Column tests are declared once, as lists of uses below; the violation
queries and the suite read the same lists. Each use's failures are counted
by an aggregate, all uses are combined with ``unionByName`` and joined to
the list of tests, so a test with no failure still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators import quality
from hirelake.plans import alerts
from hirelake.plans.models import Models
from hirelake.plans.staging import INTERVIEW_KEY
from hirelake.schemas import OUTCOME_VALUES, SOURCE_VALUES

# Columns declared unique, as (relation, column).
UNIQUE_USES = [
    ("raw_candidates", "candidate_id"),
    ("raw_applications", "app_id"),
    ("raw_interviews", "interview_id"),
    ("stg_candidates", "candidate_id"),
    ("stg_applications", "app_id"),
    ("stg_interviews", "interview_id"),
    ("dm_hiring_process", "app_id"),
    ("monthly_active_applications", "report_month"),
]

# Columns declared not null, as (relation, column).
NOT_NULL_USES = [
    ("raw_candidates", "candidate_id"),
    ("raw_candidates", "full_name"),
    ("raw_candidates", "source"),
    ("raw_applications", "app_id"),
    ("raw_applications", "candidate_id"),
    ("raw_interviews", "interview_id"),
    ("raw_interviews", "app_id"),
    ("stg_candidates", "candidate_id"),
    ("stg_applications", "app_id"),
    ("stg_interviews", "interview_id"),
    ("dm_hiring_process", "app_id"),
    ("dm_hiring_process", "candidate_id"),
    ("dm_hiring_process", "full_name"),
    ("dm_hiring_process", "source"),
    ("dm_hiring_process", "passed_interviews_count"),
    ("monthly_active_applications", "report_month"),
    ("monthly_active_applications", "active_application_count"),
    ("cumulative_hires_by_source", "source"),
    ("cumulative_hires_by_source", "hire_month"),
    ("cumulative_hires_by_source", "cumulative_hires"),
]

# Columns with a closed domain, as (relation, column, accepted values).
ACCEPTED_VALUES_USES = [
    ("raw_candidates", "source", SOURCE_VALUES),
    ("raw_interviews", "outcome", OUTCOME_VALUES),
]

# Foreign keys, as (child relation, column, parent relation, parent column).
RELATIONSHIP_USES = [
    ("raw_applications", "candidate_id", "raw_candidates", "candidate_id"),
    ("raw_interviews", "app_id", "raw_applications", "app_id"),
]

ROW_IDS = {"raw_applications": "app_id", "raw_interviews": "interview_id"}

# Staged tables that hold exactly the rows of a raw one; counts over the raw one answer their tests too.
SAME_ROWS = {"stg_candidates": "raw_candidates", "stg_applications": "raw_applications"}

# Query tests: (name, relation, severity).
QUERY_TESTS = [
    ("interview_not_before_application", "stg_interviews", "warn"),
    ("decision_not_before_application", "stg_applications", "error"),
    ("interviews_deduped", "stg_interviews", "error"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_key_violations(models: Models) -> DataFrame:
    parts = []
    for rel, col in UNIQUE_USES:
        rep = quality.repeated_values(models[rel], col)
        parts.append(rep.select(F.lit(rel).alias("relation_name"), F.lit(col).alias("column_name"),
                                F.col(col).cast("string").alias("key_value"), "cnt"))
    return _union(parts)


def not_null_violations(models: Models) -> DataFrame:
    by_rel: dict[str, list[str]] = {}
    for rel, col in NOT_NULL_USES:
        by_rel.setdefault(rel, []).append(col)
    parts = [quality.null_counts(models[rel], cols)
             .select(F.lit(rel).alias("relation_name"), "column_name", "null_rows")
             for rel, cols in by_rel.items()]
    return _union(parts)


def accepted_values_violations(models: Models) -> DataFrame:
    parts = [quality.rejected_values(models[rel], col, values)
             .select(F.lit(rel).alias("relation_name"), F.lit(col).alias("column_name"),
                     F.col(col).alias("value"), "cnt")
             for rel, col, values in ACCEPTED_VALUES_USES]
    return _union(parts)


def relationship_violations(models: Models) -> DataFrame:
    parts = [quality.dangling_keys(models[child], col, models[parent], field)
             .select(F.lit(child).alias("relation_name"), F.lit(col).alias("column_name"),
                     F.col(ROW_IDS[child]).alias("row_id"), F.col(col).alias("missing_key"))
             for child, col, parent, field in RELATIONSHIP_USES]
    return _union(parts)


def test_definitions() -> list[tuple[str, str, str]]:
    """All 35 tests as (check_name, relation, severity), in declaration order."""
    tests = [(f"unique.{r}.{c}", r, "error") for r, c in UNIQUE_USES]
    tests += [(f"not_null.{r}.{c}", r, "error") for r, c in NOT_NULL_USES]
    tests += [(f"accepted_values.{r}.{c}", r, "error") for r, c, _ in ACCEPTED_VALUES_USES]
    tests += [(f"relationships.{r}.{c}", r, "error") for r, c, _, _ in RELATIONSHIP_USES]
    tests += list(QUERY_TESTS)
    return tests


SUITE_SCHEMA = "check_name string, relation string, severity string, failures bigint, status string"

# Derived relations several tests read; kept for the duration of one suite run.
SHARED = ["stg_interviews", "dm_hiring_process"]


def run_data_test_suite(spark: SparkSession, models: Models) -> DataFrame:
    """Run the suite once, with the relations several tests share kept in storage.

    The staged interviews and the mart are persisted (memory, spilling to
    disk) while the 35 counts are computed, so their shuffles run once; the
    35 result rows are collected and the storage released. A lost executor
    only costs recomputing its cached partitions from lineage.
    """
    kept = []
    for name in SHARED:
        df = models[name].persist()
        models.replace(name, df)
        kept.append(df)
    try:
        rows = data_test_suite(spark, models).collect()
    finally:
        for df in kept:
            df.unpersist()
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def data_test_suite(spark: SparkSession, models: Models) -> DataFrame:
    """Grade every declared test: failures, and pass, warn or fail by severity.

    Per relation, the unique test and all not-null tests share one
    aggregate (``key_and_null_counts``), so each relation is read once for
    them, and staged tables that equal a raw one aren't read again; accepted values, relationships and the query tests add one
    aggregate each. Lazy: relations are read as ``models`` provides them.
    """
    unique = dict(UNIQUE_USES)
    not_null: dict[str, list[str]] = {}
    for rel, col in NOT_NULL_USES:
        not_null.setdefault(rel, []).append(col)
    failing = []
    for rel in dict.fromkeys([r for r, _ in UNIQUE_USES] + list(not_null)):
        if rel in SAME_ROWS:
            continue
        u, cols = unique.get(rel), not_null.get(rel, [])
        counts = quality.key_and_null_counts(models[rel], u, cols)
        pairs = []
        for r in [rel, *[staged for staged, raw in SAME_ROWS.items() if raw == rel]]:
            pairs += [(f"unique.{r}.{u}", "repeated")] if u else []
            pairs += [(f"not_null.{r}.{c}", f"nulls_{c}") for c in not_null.get(r, [])]
        stacked = ", ".join(f"'{name}', `{col}`" for name, col in pairs)
        failing.append(counts.selectExpr(f"stack({len(pairs)}, {stacked}) as (check_name, failures)"))
    for rel, col, values in ACCEPTED_VALUES_USES:
        failing.append(quality.rejected_values(models[rel], col, values)
                       .agg(F.count(F.lit(1)).alias("failures"))
                       .select(F.lit(f"accepted_values.{rel}.{col}").alias("check_name"), "failures"))
    for child, col, parent, field in RELATIONSHIP_USES:
        failing.append(quality.dangling_key_count(models[child], col, models[parent], field)
                       .select(F.lit(f"relationships.{child}.{col}").alias("check_name"),
                               F.col("violations").alias("failures")))
    stg_i, stg_a = models["stg_interviews"], models["stg_applications"]
    failing.append(alerts.interview_before_application(stg_i, stg_a)
                   .agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit("interview_not_before_application").alias("check_name"), "failures"))
    failing.append(alerts.decision_before_application(stg_a)
                   .agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit("decision_not_before_application").alias("check_name"), "failures"))
    failing.append(quality.duplicate_keys(stg_i, INTERVIEW_KEY)
                   .agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit("interviews_deduped").alias("check_name"), "failures"))
    counts = _union([f.select("check_name", F.col("failures").cast("long")) for f in failing])
    tests = spark.createDataFrame(test_definitions(), "check_name string, relation string, severity string")
    out = tests.join(counts, "check_name", "left").select(
        "check_name", "relation", "severity",
        F.coalesce(F.col("failures"), F.lit(0).cast("long")).alias("failures"))
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return out.withColumn("status", status)
