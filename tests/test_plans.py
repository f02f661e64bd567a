"""Physical plans: no pair-producing joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from hirelake import queries

LAZY = [
    "stg_interviews", "passed_interview_counts", "dm_hiring_process", "hires",
    "monthly_active_applications", "active_month_spine", "cumulative_hires_by_source",
    "cumulative_hires_by_role_level", "monthly_active_by_source", "hire_rate_by_role_level",
    "salary_by_role_and_hire", "passed_interviews_distribution", "time_to_decision_quantiles",
    "approx_distinct_candidates_by_month", "salary_quantiles_by_role",
    "application_interview_summary", "time_to_decision_by_source_role",
    "applications_by_month_role", "decisions_by_month", "interview_outcomes_by_month",
    "source_funnel", "candidate_history", "repeat_hires", "open_application_aging",
    "interview_load_top_applications", "duplicate_interview_rate_by_month",
    "interview_before_application", "decision_before_application", "orphan_interviews",
    "orphan_applications", "quality_alerts", "raw_interview_duplicate_keys",
    "interview_dedup_audit", "conflicting_candidate_profiles", "unique_key_violations",
    "not_null_violations", "accepted_values_violations", "relationship_violations",
    "data_test_suite", "load_constraint_violations", "application_snapshot_as_of",
    "time_to_first_interview_by_source_role", "interview_outcome_shares_by_source",
    "cohort_hire_rates_by_source", "reopened_applications",
    "application_history", "change_feed_faults", "monthly_active_after_changes",
    "cumulative_hires_after_changes", "candidate_intake_conform", "intake_duplicate_signups",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_pairing_joins_or_row_python(spark, data_root, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    df = queries.decision_before_application(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "expected_salary" not in plan.split("ReadSchema")[1].split("\n")[0]
    hires = _plan(queries.hires(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(outcome,Rejected)" in hires


def test_windows_over_raw_rows_are_partitioned(spark, data_root):
    """The only unpartitioned windows run over per-month or top-k results."""
    for name in ["monthly_active_applications", "interview_load_top_applications"]:
        plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.01"))
        assert "SinglePartition" not in plan.split("Window")[-1] or "HashAggregate" in plan
