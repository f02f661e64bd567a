"""Stored jobs: all-or-nothing loads, full refreshes, appends and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake.jobs import changes as change_jobs
from hirelake.jobs import intake as intake_jobs
from hirelake.jobs import warehouse
from hirelake.sources.schema_check import SchemaMismatch, one_of_each_footer, require_declared_schemas, schema_report
from hirelake import queries
from hirelake.plans.models import Models
from hirelake.schemas import SCHEMAS
from hirelake.sources.stored import CatalogConflict, StoredTables
from tests import sample
from tests.landed import land

D = dt.date
TS = dt.datetime


def _sample_tables():
    apps = [(*r, __import__("decimal").Decimal("50000.00")) for r in sample.APPLICATIONS]
    return {"raw_candidates": sample.CANDIDATES, "raw_applications": apps,
            "raw_interviews": sample.INTERVIEWS}


def _store(spark, scratch):
    return StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def test_clean_load_is_stored_and_dirty_load_changes_nothing(spark, scratch):
    clean = land(spark, scratch, _sample_tables())
    store = _store(spark, scratch)
    out = {r.table_name: r for r in warehouse.raw_warehouse_load(spark, clean, store).collect()}
    assert {r.status for r in out.values()} == {"loaded"}
    assert out["raw_interviews"].rows_read == 12
    stored = lambda: sorted(glob.glob(store.path("raw", "*") + "/*"))
    before = stored()
    tables = _sample_tables()
    tables["raw_candidates"] = tables["raw_candidates"] + [tables["raw_candidates"][0]]
    dirty = land(spark, scratch, tables)
    out = {r.table_name: r for r in warehouse.raw_warehouse_load(spark, dirty, store).collect()}
    assert {r.status for r in out.values()} == {"rejected"}
    assert out["raw_candidates"].violations == 1 and out["raw_interviews"].violations == 0
    assert stored() == before and len(before) >= 6


def test_staging_refresh_rerun_stores_the_same_rows(spark, scratch):
    landed = land(spark, scratch, _sample_tables())
    store = _store(spark, scratch)
    first = sorted(warehouse.staging_refresh(spark, landed, store).collect())
    rows1 = sorted(store.read("staging", "stg_interviews").collect())
    second = sorted(warehouse.staging_refresh(spark, landed, store).collect())
    assert first == second
    assert dict((r.relation_name, r.row_count) for r in first)["stg_interviews"] == 9
    assert sorted(store.read("staging", "stg_interviews").collect()) == rows1


def test_a_stopped_write_is_made_good_by_the_next(spark, scratch):
    store = _store(spark, scratch)
    assert store.write(spark.range(3), "staging", "t") == 3
    with pytest.raises(Exception):
        store.write(spark.range(9).selectExpr("1 / (id - 8) as id"), "staging", "t")
    assert store.write(spark.range(4), "staging", "t") == 4
    assert store.read("staging", "t").count() == spark.table("staging.t_snapshot").count() == 4
    assert store.write(spark.range(0), "staging", "t") == 0 and store.read("staging", "t").count() == 0


def test_full_run_rerun_and_views(spark, scratch):
    landed = land(spark, scratch, _sample_tables())
    store = _store(spark, scratch)
    first = {r.result_name: r.row_count
             for r in warehouse.warehouse_full_run(spark, landed, "2022-04-10", store).collect()}
    again = {r.result_name: r.row_count
             for r in warehouse.warehouse_full_run(spark, landed, "2022-04-10", store).collect()}
    assert first == again
    assert first == {"stg_candidates": 5, "stg_applications": 7, "stg_interviews": 9,
                     "dm_hiring_process": 7, "quality_alerts": 1, "data_test_suite": 35,
                     "monthly_active_applications": 6, "cumulative_hires_by_source": 45}
    assert spark.table("marts.dm_hiring_process_snapshot").count() == 7
    views = {r.relation_name: r.row_count for r in warehouse.layer_views_publish(spark, landed).collect()}
    assert views["stg_interviews"] == 9 and views["dm_hiring_process"] == 7
    assert views["cumulative_hires_by_source"] == 45


def test_schema_check_reports_mismatch_and_unexpected_columns(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    (spark.createDataFrame([(1, "a", 2)], "candidate_id int, full_name string, extra int")
     .write.parquet(f"{folder}/raw_candidates.parquet"))
    rows = {(r[0], r[1]): r[4] for r in schema_report(spark, folder, ["raw_candidates"])}
    assert rows[("raw_candidates", "candidate_id")] == "mismatch"
    assert rows[("raw_candidates", "full_name")] == "ok"
    assert rows[("raw_candidates", "source")] == "missing"
    assert rows[("raw_candidates", "extra")] == "unexpected"
    with pytest.raises(SchemaMismatch):
        require_declared_schemas(spark, folder, ["raw_candidates"])


def test_schema_check_reads_all_footers_in_one_job(spark, scratch):
    table = tempfile.mkdtemp(prefix="landed files-", dir=scratch) + "/raw_candidates.parquet"
    spark.range(0, 40, 1, 20).selectExpr("id candidate_id", "'a' full_name").write.parquet(table)
    odd = spark.range(1).selectExpr("cast(id as int) candidate_id", "'a b' full_name", "'Referral' source")
    odd.coalesce(1).write.mode("append").parquet(table)
    files = spark.read.parquet(table).inputFiles()
    assert len(files) == 21
    assert len(one_of_each_footer(spark, files)) == 2
    assert one_of_each_footer(spark, ["elsewhere://a/1", "elsewhere://a/2"]) == ["elsewhere://a/1", "elsewhere://a/2"]
    rows = {r[1]: (r[3], r[4]) for r in schema_report(spark, table.rsplit("/", 1)[0], ["raw_candidates"])}
    assert rows == {"candidate_id": ("int", "mismatch"), "full_name": ("string", "ok"),
                    "source": (None, "missing"), "profile_created_date": (None, "missing")}


INTAKE = [  # made-up sign-ups for the test
    (100, TS(2025, 1, 2, 9), "Ana Lima", "LinkedIn", "2020-01-01"),
    (101, TS(2025, 1, 1, 9), "Ben Ortiz", "Referral", " 2021-02-03 "),
    (102, TS(2025, 1, 3, 9), None, "Referral", "2021-02-03"),
    (103, TS(2025, 1, 4, 9), "Cleo Park", "Agency", "2024-02-30"),
    (101, TS(2025, 1, 1, 9), "Ben Ortiz", "Referral", " 2021-02-03 "),
]


def test_intake_append_is_once_per_submission(spark, scratch):
    landed = land(spark, scratch, {"raw_candidates": sample.CANDIDATES, "candidate_intake": INTAKE})
    store = _store(spark, scratch)
    first = sorted(intake_jobs.candidate_intake_append(spark, landed, store).collect())
    assert [(r.candidate_id, r.full_name) for r in first] == [(16, "Ben Ortiz"), (17, "Ana Lima")]
    again = sorted(intake_jobs.candidate_intake_append(spark, landed, store).collect())
    assert again == first
    assert intake_jobs.appended_candidates(store).count() == 2
    reasons = {r.intake_id: r.reject_reason for r in intake_jobs.rejected_signups(store).collect()}
    assert reasons == {102: "null_name", 103: "bad_date"}
    assert intake_jobs.candidate_table(spark, landed, store).count() == 7


CHANGES = [
    (1, 105, "update", 12, "Senior", D(2022, 2, 21), D(2022, 3, 1), None, TS(2025, 7, 1), TS(2025, 7, 1)),
    (2, 103, "delete", None, None, None, None, None, TS(2025, 7, 2), TS(2025, 7, 2)),
    (3, 111, "insert", 15, "Senior", D(2025, 7, 1), None, None, TS(2025, 7, 3), TS(2025, 7, 3)),
    (4, 105, "update", 12, "Senior", D(2022, 2, 21), None, None, TS(2025, 6, 30), TS(2025, 7, 20)),
    (4, 105, "update", 12, "Senior", D(2022, 2, 21), None, None, TS(2025, 6, 30), TS(2025, 7, 20)),
]


def _with_salary(rows):
    return [(*r[:7], Decimal("1.00"), *r[8:]) for r in rows]


def test_incremental_mart_matches_a_full_build_and_reruns_change_nothing(spark, scratch):
    tables = _sample_tables()
    tables["application_changes"] = _with_salary(CHANGES)
    landed = land(spark, scratch, tables)
    store = _store(spark, scratch)
    inc = sorted(change_jobs.incremental_mart_refresh(spark, landed, store).collect())
    m = queries._merged_models(spark, landed)
    full = sorted(m["dm_hiring_process"].collect())
    assert inc == full
    by_app = {r.app_id: r for r in inc}
    assert 103 not in by_app and 111 in by_app
    assert by_app[105].decision_date == D(2022, 3, 1)       # the late, older change loses
    again = sorted(change_jobs.incremental_mart_refresh(spark, landed, store).collect())
    assert again == inc


def test_changes_merge_rerun_leaves_the_table_unchanged(spark, scratch):
    tables = _sample_tables()
    tables["application_changes"] = _with_salary(CHANGES)
    landed = land(spark, scratch, tables)
    store = _store(spark, scratch)
    first = sorted(change_jobs.application_changes_merge(spark, landed, store).collect())
    second = sorted(change_jobs.application_changes_merge(spark, landed, store).collect())
    assert first == second and len(first) == 7


def test_storing_never_replaces_a_managed_table(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned")
    spark.range(5).write.mode("overwrite").saveAsTable("owned.kept")
    with pytest.raises(CatalogConflict):
        _store(spark, scratch).write(spark.range(1), "owned", "kept")
    assert spark.table("owned.kept").count() == 5


def _deliver(spark, landed, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{landed}/{name}.parquet")


def test_incremental_refresh_joins_only_concerned_applications(spark, scratch):
    tables = _sample_tables()
    tables["application_changes"] = _with_salary(CHANGES)
    landed = land(spark, scratch, tables)
    store = _store(spark, scratch)

    def batches():
        """The applications of each batch of the stored mart."""
        rows = store.read(*change_jobs.INCREMENTAL_MART).groupBy("batch_id").agg(F.sort_array(F.collect_set("app_id"))).collect()
        return [apps for _, apps in sorted(map(tuple, rows))]

    full = lambda: sorted(queries._merged_models(spark, landed)["dm_hiring_process"].collect())
    assert sorted(change_jobs.incremental_mart_refresh(spark, landed, store).collect()) == full()
    assert len(batches()) == 1
    change_jobs.incremental_mart_refresh(spark, landed, store)
    assert len(batches()) == 1                       # nothing new, nothing written
    # A new application, a change that moves one, and one that deletes one.
    _deliver(spark, landed, "raw_applications", [(130, 15, "Junior", D(2025, 8, 1), None, Decimal("2.00"))])
    _deliver(spark, landed, "application_changes", _with_salary([
        (9, 107, "update", 11, "Executive", D(2021, 1, 5), D(2022, 3, 20), None, TS(2025, 8, 1), TS(2025, 8, 1)),
        (10, 106, "delete", None, None, None, None, None, TS(2025, 8, 1), TS(2025, 8, 1))]))
    rows = change_jobs.incremental_mart_refresh(spark, landed, store).collect()
    assert sorted(rows) == full() and {r.app_id for r in rows} >= {107, 130}
    assert batches()[1] == [106, 107, 130]
    # A second profile of a candidate concerns their applications.
    _deliver(spark, landed, "raw_candidates", [(14, "Made-up Name", "Referral", D(2022, 1, 1))])
    assert sorted(change_jobs.incremental_mart_refresh(spark, landed, store).collect()) == full()
    assert 104 in batches()[2] and len(batches()[2]) < 4


def test_a_repeated_batch_leaves_the_same_mart(spark, scratch):
    tables = _sample_tables()
    tables["application_changes"] = _with_salary(CHANGES)
    landed = land(spark, scratch, tables)
    store = _store(spark, scratch)
    before = sorted(change_jobs.incremental_mart_refresh(spark, landed, store).collect())
    keys = spark.createDataFrame([(104, None), (None, 12)], "app_id bigint, candidate_id bigint")
    for _ in range(2):                               # the second run after a stop before its progress was kept
        change_jobs.refresh_applications(store, Models(spark, landed), keys, 1)
        assert sorted(change_jobs.read_incremental_mart(store).collect()) == before


def test_incremental_mart_takes_late_change_ids_and_new_interviews(spark, scratch):
    tables = _sample_tables()
    tables["application_changes"] = _with_salary(CHANGES)
    landed = land(spark, scratch, tables)
    store = _store(spark, scratch)
    change_jobs.incremental_mart_refresh(spark, landed, store)
    late = _with_salary([(0, 106, "update", 15, "Junior", D(2022, 3, 2), D(2022, 5, 1), None,
                          TS(2025, 8, 1), TS(2025, 8, 1))])       # a lower id than those applied
    for name, rows in (("application_changes", late), ("raw_interviews", [(1020, 104, D(2022, 1, 26), "Passed")])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{landed}/{name}.parquet")
    found = {r.app_id: r for r in change_jobs.incremental_mart_refresh(spark, landed, store).collect()}
    assert found[106].decision_date == D(2022, 5, 1) and found[104].passed_interviews_count == 2
    assert sorted(found.values()) == sorted(queries._merged_models(spark, landed)["dm_hiring_process"].collect())
