"""Queries over landed tables bound what one task reads, unless the session has sizes of its own. A model's features are built once."""

from __future__ import annotations

import contextlib
import io

import pytest

from hirelake import queries
from hirelake.plans.changes import before_and_after
from hirelake.plans.models import Models
from hirelake.session import FIRST_PARTITIONS, TASK_BYTES


@pytest.mark.parametrize("name", ["relationship_violations", "interview_dedup_audit", "unique_key_violations"])
def test_tasks_are_bounded(spark, data_root, name):
    fresh, own = spark.newSession(), spark.newSession()
    getattr(queries, name)(fresh, f"{data_root}/sf0.001")
    assert {k: fresh.conf.get(k) for k in TASK_BYTES} == TASK_BYTES
    for k in TASK_BYTES:
        own.conf.set(k, "1m")
    getattr(queries, name)(own, f"{data_root}/sf0.001")
    assert {own.conf.get(k) for k in TASK_BYTES} == {"1m"}


@pytest.mark.parametrize("name", ["interview_dedup_audit", "unique_key_violations"])
def test_groupings_begin_with_many_partitions(spark, data_root, name):
    """However few partitions the session's shuffles have."""
    fresh, own = spark.newSession(), spark.newSession()
    fresh.conf.set("spark.sql.shuffle.partitions", "2")
    plan = getattr(queries, name)(fresh, f"{data_root}/sf0.001")
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        plan.explain()
    assert ", 400), ENSURE_REQUIREMENTS" in shown.getvalue() and ", 2), ENSURE_REQUIREMENTS" not in shown.getvalue()
    for k in FIRST_PARTITIONS:
        own.conf.set(k, "3")
    getattr(queries, name)(own, f"{data_root}/sf0.001")
    assert {own.conf.get(k) for k in FIRST_PARTITIONS} == {"3"}


def test_only_changed_applications_are_compared(spark, data_root):
    """Applications that the feed doesn't name leave before the mart is built."""
    landed = Models(spark, f"{data_root}/sf0.001")
    feed = landed["application_changes"].limit(5).persist()
    before, after = before_and_after(landed["raw_applications"], feed)
    named = {r.app_id for r in feed.collect()}
    assert {r.app_id for r in before.unionByName(after).collect()} <= named
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        queries.mart_change_report(spark, f"{data_root}/sf0.001").explain()
    assert "LeftAnti" not in shown.getvalue()


def test_model_scores_stored_features(spark, data_root):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        queries.hire_outcome_model(spark, f"{data_root}/sf0.001").explain()
    assert "ExistingRDD" in plan.getvalue() and "FileScan" not in plan.getvalue()
