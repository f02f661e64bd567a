"""Loads that set faulty records aside, the purge of old names, exports, and reports on offers.

All people, decisions and deliveries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

import pytest

from hirelake import queries
from hirelake.jobs import deliveries, export, retention, warehouse
from hirelake.jobs.intake import appended_candidates, candidate_intake_append, candidate_table
from hirelake.plans.changes import mart_change_report
from hirelake.plans.decisions import typed_decisions
from hirelake.schemas import SCHEMAS
from hirelake.sources.schema_check import SchemaMismatch, require_declared_schemas, schema_report
from hirelake.sources.stored import StoredTables
from hirelake.streaming.jobs import candidate_intake_stream_append
from tests import sample
from tests.landed import land

D = dt.date
APPS = [(*r, Decimal("50000.00")) for r in sample.APPLICATIONS]
TABLES = {"raw_candidates": sample.CANDIDATES, "raw_applications": APPS, "raw_interviews": sample.INTERVIEWS}


def _store(spark, scratch):
    return StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def _append(spark, landed, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{landed}/{name}.parquet")


def test_faulty_records_and_those_below_them_are_set_aside(spark, scratch):
    pay = Decimal("1.00")
    landed = land(spark, scratch, {
        "raw_candidates": [(1, "Ana", "Referral", D(2024, 1, 1)), (1, "Ana", "Referral", D(2024, 1, 1)),
                           (2, "Ben", "Referral", D(2024, 1, 1)), (2, "BEN", None, D(2024, 1, 1)),
                           (3, "x" * 151, "Referral", D(2024, 1, 1)), (4, "\U0001f600" * 150, "", D(2024, 1, 1))],
        "raw_applications": [(10, 1, "Junior", D(2024, 1, 2), None, pay), (11, 2, "Junior", D(2024, 1, 2), None, pay),
                             (12, None, "y" * 31, D(2024, 1, 2), None, pay), (13, 4, "", D(2024, 1, 2), None, pay)],
        "raw_interviews": [(20, 10, D(2024, 1, 3), "Passed"), (21, 11, D(2024, 1, 3), "Passed"),
                           (22, 99, D(2024, 1, 3), None), (23, None, D(2024, 1, 3), "Passed")]})
    store = _store(spark, scratch)
    want = {("raw_candidates", 2, "primary_key"), ("raw_candidates", 2, "not_null"),
            ("raw_candidates", 3, "max_length"), ("raw_applications", 11, "foreign_key"),
            ("raw_applications", 12, "not_null"), ("raw_applications", 12, "max_length"),
            ("raw_interviews", 21, "foreign_key"), ("raw_interviews", 22, "foreign_key"),
            ("raw_interviews", 22, "not_null"), ("raw_interviews", 23, "not_null")}
    for _ in range(2):
        rows = deliveries.raw_quarantine_load(spark, landed, store).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want
        kept = {n: sorted(r[0] for r in store.read("accepted", n).collect()) for n in TABLES}
        assert kept == {"raw_candidates": [1, 4], "raw_applications": [10, 13], "raw_interviews": [20]}
        assert store.read("rejected", "raw_candidates").count() == 3


DECISIONS = [  # id, date and salary as delivered, and as they should be read
    (1, " 2024-02-29 ", "85000", D(2024, 2, 29), "85000.00", []),
    (2, "2024-02-30", " 0012.345", None, "12.35", ["decided_on"]),
    (3, "0000-01-01", "9999999999.995", None, None, ["decided_on", "offered_salary"]),
    (4, "29/02/2024", "1.00499999", None, "1.00", ["decided_on"]),
    (5, None, None, None, None, []),
    (6, "", "", None, None, ["decided_on", "offered_salary"]),
    (7, "2024-01-01\n", "9999999999.994", None, "9999999999.99", ["decided_on"]),
    (8, "0001-01-01", "1,000", D(1, 1, 1), None, ["offered_salary"]),
    (9, "2024-01-01", "7" * 60, D(2024, 1, 1), None, ["offered_salary"]),
    (10, "2024-01-01", "0" * 60 + "." + "9" * 60, D(2024, 1, 1), "1.00", []),
    (11, "\t2024-01-01", "5.", None, None, ["decided_on", "offered_salary"]),
]


def test_decisions_are_typed_or_set_aside_with_their_text(spark, scratch):
    rows = [(i, 100 + i, "offer", day, pay, None) for i, day, pay, *_ in DECISIONS]
    landed = land(spark, scratch, {"application_decisions": rows + rows[:2]})
    store = _store(spark, scratch)
    found = deliveries.decision_delivery_load(spark, landed, store)
    assert dict(found.dtypes)["offered_salary"] == "decimal(12,2)"
    got = sorted((r.decision_id, r.decided_on, r.offered_salary, r.failed_columns) for r in found.collect())
    assert got == [(i, day, pay and Decimal(pay), failed) for i, _, _, day, pay, failed in DECISIONS]
    aside = {r.decision_id: r.decided_on_text for r in store.read("rejected", "application_decisions").collect()}
    assert aside[4] == "29/02/2024" and len(aside) == 8


def test_offers_and_interviewers(spark, scratch):
    decisions = [(1, 101, "offer", None, None, "accepted"), (1, 101, "offer", None, None, "accepted"),
                 (2, 102, "offer", None, None, "declined"), (3, 102, "offer", None, None, None),
                 (4, 103, "Offer", None, None, "accepted"), (5, None, "offer", None, None, "accepted"),
                 (6, 999, "offer", None, None, "accepted"), (7, 103, "offer", None, None, "accepted")]
    panels = [(1001, 7), (1001, 7), (1001, 8), (1003, 7), (1002, None), (1009, 7), (5555, 7)]
    landed = land(spark, scratch, TABLES | {"application_decisions": decisions, "interview_panels": panels})
    funnel = {tuple(r) for r in queries.offer_acceptance_funnel(spark, landed).collect()}
    assert funnel == {("Referral", 2, 2, 0), ("LinkedIn", 2, 0, 1), ("Career Page", 0, 0, 0)}
    audit = {tuple(r) for r in queries.hire_rule_audit(spark, landed).collect()}
    assert audit == {("Referral", 2, 2, 1), ("LinkedIn", 1, 0, 0), ("Career Page", 1, 0, 0)}
    load = {tuple(r) for r in queries.interviewer_load_by_month(spark, landed).collect()}
    assert load == {(7, D(2021, 11, 1), 1), (8, D(2021, 11, 1), 1), (7, D(2022, 1, 1), 1)}


def test_mart_changes_are_named_by_column(spark):
    mart = sample.models(spark)["dm_hiring_process"]
    base = {r.app_id: r for r in mart.collect()}
    a, b = base[101].asDict(), base[102].asDict()
    before = [a, a | {"source": None}, b, base[103].asDict()]
    after = [a | {"full_name": None}, a | {"source": None}, b, b, base[104].asDict()]
    frame = lambda rows: spark.createDataFrame([tuple(r[c] for c in mart.columns) for r in rows], mart.schema)
    got = {r.app_id: (r.change, r.changed_columns) for r in mart_change_report(frame(before), frame(after)).collect()}
    assert got == {101: ("changed", ["full_name"]), 103: ("removed", None), 104: ("added", None)}
    assert mart_change_report(mart, mart).count() == 0


def test_purge_clears_stored_names_only(spark, scratch):
    landed = land(spark, scratch, TABLES | {"application_changes": []})
    store = _store(spark, scratch)
    warehouse.staging_refresh(spark, landed, store)
    warehouse.hiring_mart_refresh(spark, landed, store)
    before = sorted(store.read("marts", "dm_hiring_process").drop("full_name").collect())
    for _ in range(2):
        found = retention.candidate_retention_purge(spark, landed, "2022-02-26", store).collect()
        # 13 and 15 have open applications; 11 was decided on later in March.
        assert {tuple(r) for r in found} == {(12, D(2022, 2, 25)), (14, D(2022, 1, 31))}
        names = {r.candidate_id: r.full_name for r in store.read("staging", "stg_candidates").collect()}
        assert names == {11: "Ida Novak", 12: None, 13: "Lin Wei", 14: None, 15: "Tom Berg"}
        assert sorted(store.read("marts", "dm_hiring_process").drop("full_name").collect()) == before
    assert retention.candidate_retention_purge(spark, landed, "2000-01-01", store).count() == 0


def test_reports_are_written_in_reading_order(spark, scratch):
    people = [*sample.CANDIDATES[:4], (15, "Tom Berg", " a, b", D(2022, 3, 1))]
    landed = land(spark, scratch, TABLES | {"raw_candidates": people})
    store = _store(spark, scratch)
    for _ in range(2):
        rows = sorted(export.report_export(spark, landed, "2022-04-10", store).collect())
    active = [r for r in rows if r.report_name == "monthly_active_applications"]
    assert [r.row_no for r in active] == list(range(1, 7)) and active[0].month == D(2021, 11, 1)
    [path] = glob.glob(export.export_path(store, "monthly_active_applications") + "/*.csv")
    lines = open(path).read().splitlines()
    assert lines[0] == "report_month,active_application_count"
    assert lines[1:] == [f"{r.month},{r.active_application_count}" for r in active]
    empty = land(spark, scratch, {n: [] for n in TABLES})
    assert export.report_export(spark, empty, "2022-04-10", store).count() == 0
    [path] = glob.glob(export.export_path(store, "cumulative_hires_by_source") + "/*.csv")
    assert open(path).read().splitlines() == ["source,hire_month,monthly_hires,cumulative_hires"]


def test_a_faulty_second_part_file_stops_the_jobs(spark, scratch):
    landed = land(spark, scratch, TABLES)
    (spark.createDataFrame([(1, "Ana", "Referral")], "candidate_id int, full_name string, source string")
     .write.mode("append").parquet(f"{landed}/raw_candidates.parquet"))
    status = {r[1]: (r[3], r[4]) for r in schema_report(spark, landed, ["raw_candidates"])}
    assert status == {"candidate_id": ("int", "mismatch"), "full_name": ("string", "ok"), "source": ("string", "ok"),
                      "profile_created_date": (None, "missing")}
    with pytest.raises(SchemaMismatch):
        require_declared_schemas(spark, landed, ["raw_candidates"])


def test_views_stay_current_after_refreshes_and_raw_holds_the_validated_load(spark, scratch):
    landed = land(spark, scratch, TABLES)
    store = _store(spark, scratch)
    warehouse.raw_warehouse_load(spark, landed, store)
    warehouse.layer_views_publish(spark, landed)
    for _ in range(3):
        warehouse.staging_refresh(spark, landed, store)
        warehouse.hiring_mart_refresh(spark, landed, store)
    assert spark.table("marts.dm_hiring_process").count() == 7
    _append(spark, landed, "raw_applications", [(120, 11, "Junior", D(2022, 3, 3), None, Decimal("1.00"))])
    assert spark.table("marts.dm_hiring_process").count() == 8
    assert spark.table("marts.dm_hiring_process_snapshot").count() == 7
    assert spark.table("raw.raw_applications").count() == 7


def test_batch_and_stream_sign_ups_share_one_table(spark, scratch):
    person = lambda i: (i, dt.datetime(2025, 1, 1, i - 100), f"Person {i}", "LinkedIn", "2020-01-01")
    landed = land(spark, scratch, {"raw_candidates": sample.CANDIDATES, "candidate_intake": [person(101), person(102)]})
    store = _store(spark, scratch)
    candidate_intake_append(spark, landed, store)
    _append(spark, landed, "candidate_intake", [person(103)])
    streamed = candidate_intake_stream_append(spark, landed, store)
    assert {r.intake_id: r.candidate_id for r in streamed.collect()} == {101: 16, 102: 17, 103: 18}
    candidate_intake_append(spark, landed, store)
    assert appended_candidates(store).count() == 3 and candidate_table(spark, landed, store).count() == 8
