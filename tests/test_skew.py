"""Hot keys: results stay exact when adaptive execution splits skewed partitions.

Broadcast joins are switched off and the skew thresholds lowered so that
the hot application and the hot candidate really are split across tasks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from hirelake import queries
from hirelake.plans.reference_sql import statements
from tests.compare import assert_same_rows
from tests.landed import land

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

NAMES = ["relationship_violations", "application_history", "application_changes_merge", "change_feed_faults"]


def _tables():
    base = dt.date(2024, 1, 1)
    cands = [(c, f"Person {c}", ["LinkedIn", "Referral", None][c % 3], base) for c in range(1, 40)]
    apps = []
    for a in range(1, 400):
        cand = 1 if a % 4 else a % 45             # candidate 1 holds three quarters; some dangle
        decided = None if a % 5 == 0 else base + dt.timedelta(days=a % 200)
        apps.append((a, cand, "Junior", base + dt.timedelta(days=a % 90), decided, Decimal("1.00")))
    apps.append(apps[3])                           # a repeated row
    interviews, i = [], 1
    for k in range(3000):                          # application 1 holds most interviews
        interviews.append((i, 1, base + dt.timedelta(days=k % 300 - 20),
                           ["Passed", "Rejected", "No Show", None][k % 4]))
        i += 1
    for a in range(2, 420):
        interviews.append((i, a, base + dt.timedelta(days=a % 100), "Passed"))
        interviews.append((i + 1, a, base + dt.timedelta(days=a % 100), "Passed"))   # a repeat
        i += 2
    changes = []
    for k in range(500):                           # application 1 holds most changes
        at = dt.datetime(2025, 7, 1) + dt.timedelta(minutes=k // 2)
        changes.append((10_000 + k, 1 if k % 5 else 2 + k, "update", 1, "Senior", base,
                        base + dt.timedelta(days=k % 30), Decimal("2.00"), at, at))
    return {"raw_candidates": cands, "raw_applications": apps, "raw_interviews": interviews,
            "application_changes": changes}


@pytest.fixture(scope="module")
def skewed(spark, scratch):
    folder = land(spark, scratch, _tables(), parts=4)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield folder
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_hot_keys_give_exact_results(spark, skewed, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["raw_candidates", "raw_applications", "raw_interviews", "application_changes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{skewed}/{t}.parquet/*.parquet'")
    assert_same_rows(getattr(queries, name)(spark, skewed), con, statements()[name])


def test_hot_application_staging_and_hires(spark, skewed):
    tables, first = _tables(), {}
    for i, *key in tables["raw_interviews"]:
        first[tuple(key)] = min(i, first.get(tuple(key), i))
    assert sorted(r.interview_id for r in queries.stg_interviews(spark, skewed).collect()) == sorted(first.values())
    people = {c[0] for c in tables["raw_candidates"]}
    rejected = {app for app, _, outcome in first if outcome == "Rejected"}
    hired = [a[0] for a in tables["raw_applications"] if a[1] in people and a[4] and a[0] not in rejected]
    assert sorted(r.app_id for r in queries.hires(spark, skewed).collect()) == sorted(hired)


def test_hot_application_join_is_split(spark, skewed):
    df = queries.interview_before_application(spark, skewed)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
