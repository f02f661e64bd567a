"""Laws the queries promise, checked on the landed test datasets."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake import queries
from hirelake.plans.models import Models

DATASETS = ["sf0.01", "odd"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_snapshot_bounds(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    late = queries.application_snapshot_as_of(spark, tables, dt.datetime(2100, 1, 1))
    assert _rows(late) == _rows(queries.application_changes_merge_view(spark, tables))
    early = queries.application_snapshot_as_of(spark, tables, dt.datetime(2000, 1, 1))
    assert _rows(early) == _rows(Models(spark, tables)["raw_applications"].distinct())


@pytest.mark.parametrize("dataset", DATASETS)
def test_spine_is_the_report_months(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    spine = _rows(queries.active_month_spine(spark, tables, "2026-01-01"))
    report = _rows(queries.monthly_active_applications(spark, tables, "2026-01-01").select("report_month"))
    assert spine == report
    months = [r[0] for r in spine]
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_dedup_counts_add_up(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    m = Models(spark, tables)
    removed = m["raw_interviews"].count() - m["stg_interviews"].count()
    dup = queries.raw_interview_duplicate_keys(spark, tables).agg(F.sum(F.col("cnt") - 1)).first()[0]
    audit = queries.interview_dedup_audit(spark, tables)
    assert dup == removed
    assert audit.agg(F.sum("removed_rows")).first()[0] == removed
    assert audit.where("removed_ids > removed_rows").count() == 0
    rate = queries.duplicate_interview_rate_by_month(spark, tables)
    assert rate.agg(F.sum("removed_rows")).first()[0] == removed


@pytest.mark.parametrize("dataset", DATASETS)
def test_candidate_ids_are_contiguous_and_ordered(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    m = Models(spark, tables)
    top = m["raw_candidates"].agg(F.max("candidate_id")).first()[0]
    ids = queries.candidate_id_assignment(spark, tables)
    arrival = (m["candidate_intake"].dropDuplicates(["intake_id"])
               .select("intake_id", "received_at"))
    rows = sorted(ids.join(arrival, "intake_id").collect(), key=lambda r: (r.received_at, r.intake_id))
    assert [r.candidate_id for r in rows] == list(range(top + 1, top + 1 + len(rows)))


def _key(name):
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@pytest.mark.parametrize("dataset", DATASETS)
def test_duplicate_signups_match_a_python_scan(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    seen = {}
    for r in Models(spark, tables)["candidate_intake"].collect():
        if r.full_name is not None:
            seen[r.intake_id] = (_key(r.full_name), r.received_at)
    groups = defaultdict(list)
    for key, ts in seen.values():
        groups[key].append(ts)
    want = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: (r.signups, r.first_received_at, r.last_received_at)
           for r in queries.intake_duplicate_signups(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_report_laws(spark, data_root, dataset):
    tables = f"{data_root}/{dataset}"
    m = Models(spark, tables)
    mart_rows = m["dm_hiring_process"].count()
    dist = queries.passed_interviews_distribution(spark, tables)
    assert dist.agg(F.sum("applications")).first()[0] == mart_rows
    assert dist.where("hires > decided OR decided > applications").count() == 0
    funnel = queries.source_funnel(spark, tables)
    assert funnel.where("hires > decided OR decided > applications "
                        "OR with_passed_interview > applications").count() == 0
    hist = queries.candidate_history(spark, tables)
    assert hist.where("hires + open_applications > applications").count() == 0
    by_role = queries.applications_by_month_role(spark, tables)
    assert by_role.agg(F.sum("applications")).first()[0] == m["stg_applications"].count()
    summary = queries.application_interview_summary(spark, tables)
    assert summary.where("interviews != passed + rejected + no_show + other_outcome").count() == 0
    cum = queries.cumulative_hires_by_source(spark, tables)
    last = cum.groupBy("source").agg(F.max_by("cumulative_hires", "hire_month").alias("total"))
    hires = m["hires"].groupBy("source").count()
    joined = last.join(hires, last.source.eqNullSafe(hires.source), "left").collect()
    for r in joined:
        assert r.total == (r["count"] if r[0] is not None else 0)
