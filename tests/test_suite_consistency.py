"""The graded suite agrees with the violation queries it summarises."""

from __future__ import annotations

import pytest

from hirelake.plans import alerts, data_tests
from hirelake.plans.models import Models
from hirelake.plans.staging import INTERVIEW_KEY
from hirelake.operators.quality import duplicate_keys


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_suite_failures_equal_violation_rows(spark, data_root, dataset):
    m = Models(spark, f"{data_root}/{dataset}", "2026-01-01")
    suite = {r.check_name: r for r in data_tests.data_test_suite(spark, m).collect()}
    assert len(suite) == 35
    want = {}
    for r in data_tests.unique_key_violations(m).groupBy("relation_name", "column_name").count().collect():
        want[f"unique.{r.relation_name}.{r.column_name}"] = r["count"]
    for r in data_tests.not_null_violations(m).collect():
        want[f"not_null.{r.relation_name}.{r.column_name}"] = r.null_rows
    for r in data_tests.accepted_values_violations(m).groupBy("relation_name", "column_name").count().collect():
        want[f"accepted_values.{r.relation_name}.{r.column_name}"] = r["count"]
    for r in data_tests.relationship_violations(m).groupBy("relation_name", "column_name").count().collect():
        want[f"relationships.{r.relation_name}.{r.column_name}"] = r["count"]
    want["interview_not_before_application"] = alerts.interview_before_application(
        m["stg_interviews"], m["stg_applications"]).count()
    want["decision_not_before_application"] = alerts.decision_before_application(
        m["stg_applications"]).count()
    want["interviews_deduped"] = duplicate_keys(m["stg_interviews"], INTERVIEW_KEY).count()
    for name, row in suite.items():
        assert row.failures == want.get(name, 0), name
        expected = "pass" if row.failures == 0 else ("warn" if row.severity == "warn" else "fail")
        assert row.status == expected
    assert suite["interview_not_before_application"].severity == "warn"


def test_persisted_run_equals_the_lazy_suite(spark, data_root):
    m = Models(spark, f"{data_root}/odd", "2026-01-01")
    lazy = sorted(tuple(r) for r in data_tests.data_test_suite(spark, m).collect())
    eager = sorted(tuple(r) for r in data_tests.run_data_test_suite(
        spark, Models(spark, f"{data_root}/odd", "2026-01-01")).collect())
    assert eager == lazy
    assert not spark.sparkContext._jsc.getPersistentRDDs().values()
