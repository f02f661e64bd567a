"""Approximate reports stay within their error bounds; the model beats chance."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake import queries
from hirelake.plans.model import application_features, held_out_auc
from hirelake.plans.models import Models
from hirelake.functions.dates import month_start

DATASETS = ["sf0.01", "odd"]


def _within_rank_error(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_or_below = bisect.bisect_right(values, v)
    return v in values and below <= q * n + tol * n and at_or_below >= q * n - tol * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_salary_quantiles(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    groups = defaultdict(list)
    for r in Models(spark, tables)["stg_applications"].select("role_level", "expected_salary").collect():
        groups[r.role_level].append(r.expected_salary)
    rows = queries.salary_quantiles_by_role(spark, tables).collect()
    assert {r.role_level for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.role_level]
        assert r.applications == len(vals)
        for q, v in ((0.25, r.p25_salary), (0.5, r.p50_salary), (0.75, r.p75_salary)):
            assert _within_rank_error(vals, v, q), (r.role_level, q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_time_to_decision_quantiles(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    groups = defaultdict(list)
    mart = Models(spark, tables)["dm_hiring_process"].where("decision_date IS NOT NULL")
    for r in mart.select("source", "time_to_decision_days").collect():
        groups[r.source].append(r.time_to_decision_days)
    rows = queries.time_to_decision_quantiles(spark, tables).collect()
    assert {r.source for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.source]
        assert r.decided == len(vals)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            assert _within_rank_error(vals, v, q), (r.source, q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_candidates(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    apps = Models(spark, tables)["stg_applications"]
    exact = {r.m: r.n for r in apps.groupBy(month_start("applied_date").alias("m"))
             .agg(F.countDistinct("candidate_id").alias("n")).collect()}
    got = {r.applied_month: r.approx_candidates
           for r in queries.approx_distinct_candidates_by_month(spark, tables).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


def test_hire_model_beats_chance_on_held_out_applications(spark, data_root):
    m = Models(spark, f"{data_root}/sf0.01")
    features = application_features(m["dm_hiring_process"], m["stg_applications"], m["stg_interviews"])
    auc, _ = held_out_auc(features)
    assert 0.55 < auc < 0.99       # signal, and no label leakage
    scored = queries.hire_outcome_model(spark, f"{data_root}/sf0.01")
    open_apps = m["dm_hiring_process"].where("decision_date IS NULL").select("app_id").distinct()
    assert scored.count() == open_apps.count()
    assert scored.where("hire_probability < 0 OR hire_probability > 1").count() == 0
