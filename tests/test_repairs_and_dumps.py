"""Dumps with broken lines, misspelt values, and laws of the anonymous release."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from hirelake import queries
from hirelake.jobs.dump import dump_load, read_dump
from hirelake.jobs.releases import staging_value_repair
from hirelake.plans.process import undecided_share_by_age
from hirelake.plans.release import GROUP, anonymous_rows
from hirelake.plans.repair import repaired, value_repairs
from hirelake.sources.stored import StoredTables
from tests import sample
from tests.landed import land

D = dt.date


def _store(spark, scratch):
    return StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def test_dump_lines(spark, scratch):
    # Made-up lines; the last four are broken on purpose.
    lines = ["1\tAna\\t\\\\t \\\\\\n\tReferral\t2024-01-02", "2\t\t\\N\t\\N", "x\t\\N\tn/a\t2024-01-02",
             "3\tBen\tReferral\t2024-02-30", "4\tCleo", "5\tDee\tReferral\t2024-01-02\textra"]
    path = f"{tempfile.mkdtemp(prefix='dump-', dir=scratch)}/people"
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
    store = _store(spark, scratch)
    rows = [tuple(r)[1:] for r in dump_load(store, {"raw_candidates": path}).collect()]
    day = D(2024, 1, 2)
    assert {(*r[:4], *r[-1]) for r in rows} == {
        (1, "Ana\t\\t \\\n", "Referral", day), (2, "", None, None), (None, None, "n/a", day, "candidate_id"),
        (3, "Ben", "Referral", None, "profile_created_date"), (4, "Cleo", None, None, "source", "profile_created_date"),
        (5, "Dee", "Referral", None, "profile_created_date")}
    assert store.read("loaded", "raw_candidates").count() == 2
    assert {r.line for r in store.read("set_aside", "raw_candidates").collect()} == set(lines[2:])


def _plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_a_filter_takes_no_line_apart_again(spark, scratch):
    path = f"{tempfile.mkdtemp(prefix='dump-', dir=scratch)}/people"
    spark.createDataFrame([("1\tAna\tReferral\t2024-01-02",)], "value string").write.text(path)
    assert _plan(read_dump(spark, path, "raw_candidates").where("size(failed_columns) = 0")).count("split(value") == 1


def test_repair_shuffles_no_table_by_its_few_values(spark, data_root):
    raw = {n: queries._models(spark, f"{data_root}/sf0.001")[n] for n in ("raw_candidates", "raw_applications", "raw_interviews")}
    repairs = value_repairs(raw).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the values were many
    try:
        assert all("Exchange hashpartitioning" not in _plan(df) for df in repaired(raw, repairs).values())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_misspelt_values_are_repaired_before_repeats_are_removed(spark, scratch):
    people = [(1, "A", "Référral", D(2024, 1, 1)), (2, "B", "linked-in ", D(2024, 1, 1)), (3, "C", "Agency", D(2024, 1, 1)), (4, "D", None, D(2024, 1, 1))]
    held = [(1, 7, D(2024, 2, 1), "Passed"), (2, 7, D(2024, 2, 1), "PASSED"), (3, 7, D(2024, 2, 1), "no show"), (4, 7, D(2024, 2, 2), "Passed - pending")]
    landed = land(spark, scratch, {"raw_candidates": people, "raw_applications": [], "raw_interviews": held})
    store = _store(spark, scratch)
    found = {(r.value, r.standard_value, r.cnt) for r in staging_value_repair(spark, landed, store).collect()}
    assert found == {("Référral", "Referral", 1), ("linked-in ", "LinkedIn", 1), ("Agency", None, 1), ("PASSED", "Passed", 1),
                     ("no show", "No Show", 1), ("Passed - pending", None, 1)}
    assert {(r.interview_id, r.outcome) for r in store.read("repaired", "stg_interviews").collect()} == {
        (1, "Passed"), (3, "No Show"), (4, "Passed - pending")}
    assert [r.source for r in store.read("repaired", "stg_candidates").orderBy("candidate_id").collect()] == ["Referral", "LinkedIn", "Agency", None]


def test_a_larger_group_never_adds_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    mart, hires = queries.dm_hiring_process(spark, folder), queries.hires(spark, folder)
    counts = [anonymous_rows(mart, hires, k).count() for k in (1, 2, 5, 50)]
    assert counts[0] == mart.count() and counts == sorted(counts, reverse=True)
    assert set(anonymous_rows(mart, hires).columns) == {*GROUP, "time_to_decision_days", "passed_interviews_count", "hired"}


def test_undecided_share_by_hand(spark):
    mart = sample.models(spark)["dm_hiring_process"].limit(0)
    # Decided after 10 and 30 days, open for 20 days on the as-of date, and applied later than that.
    rows = [(D(2024, 1, 1), D(2024, 1, 11)), (D(2024, 1, 1), D(2024, 1, 31)), (D(2024, 1, 12), None), (D(2024, 3, 1), None)]
    filled = [tuple({"applied_date": a, "decision_date": d, "time_to_decision_days": (d - a).days if d else None, "passed_interviews_count": 0}.get(c) for c in mart.columns) for a, d in rows]
    got = undecided_share_by_age(spark.createDataFrame(filled, mart.schema), "2024-02-01").collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.days)] == [(10, 3, 1, 2 / 3), (30, 1, 1, 0.0)]
