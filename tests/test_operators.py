"""Generic operators against brute-force versions on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelake.operators.dedup import keep_first
from hirelake.operators.ids import sequential_ids
from hirelake.operators.latest import latest_per_key
from hirelake.operators.timeline import active_by_month

MONTHS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(30)]


def _brute_active(rows):
    starts = [s for s, _ in rows]
    ends = [e for _, e in rows]
    lo, hi = min(starts), max(max(ends), max(starts))
    months = [m for m in MONTHS if lo <= m <= hi]
    return {m: sum(1 for s, e in rows if s <= m <= e) for m in months}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20)), min_size=1, max_size=25))
def test_month_sweep_equals_brute_force(spark, pairs):
    rows = [(MONTHS[a], MONTHS[b]) for a, b in pairs]       # includes reversed intervals
    df = spark.createDataFrame(rows, "s date, e date")
    got = {r.report_month: r.active_count for r in active_by_month(df, "s", "e").collect()}
    assert got == _brute_active(rows)


def test_grouped_sweep_zero_fills_every_group(spark):
    rows = [("a", MONTHS[0], MONTHS[1]), (None, MONTHS[3], MONTHS[3]), ("a", MONTHS[2], MONTHS[0])]
    df = spark.createDataFrame(rows, "g string, s date, e date")
    got = {(r.g, r.report_month): r.active_count
           for r in active_by_month(df, "s", "e", groups=["g"]).collect()}
    assert len(got) == 8
    assert got[("a", MONTHS[0])] == 1 and got[("a", MONTHS[3])] == 0
    assert got[(None, MONTHS[3])] == 1 and got[(None, MONTHS[0])] == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 50),
                          st.sampled_from(["x", "y"])), min_size=1, max_size=30))
def test_keep_first_is_the_lowest_per_key_and_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string")
    once = keep_first(df, ["k"], "o")
    got = sorted(once.collect(), key=lambda r: (r.k is None, r.k or 0))
    want = {}
    for k, o, v in rows:
        if k not in want or (o, v) < want[k]:
            want[k] = (o, v)
    assert {(r.k, r.o, r.v) for r in got} == {(k, o, v) for k, (o, v) in want.items()}
    assert set(keep_first(once, ["k"], "o").collect()) == set(once.collect())


def test_latest_per_key_breaks_ties_by_the_second_order_column(spark):
    rows = [(1, 5, 10, "a"), (1, 5, 11, "b"), (1, 4, 12, "c"), (2, 1, 1, "d"), (2, 1, 1, "d")]
    df = spark.createDataFrame(rows, "k bigint, t bigint, id bigint, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["t", "id"], ["v"]).collect()}
    assert got == {1: "b", 2: "d"}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=60, unique=True),
       st.integers(0, 100))
def test_sequential_ids_are_dense_and_ordered(spark, keys, base):
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k bigint, t bigint")
    out = sequential_ids(df, ["t", "k"], F.lit(base), "id", partitions=4).collect()
    ordered = sorted(out, key=lambda r: (r.t, r.k))
    assert [r.id for r in ordered] == list(range(base + 1, base + 1 + len(keys)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 40)), min_size=1, max_size=40,
                unique=True))
def test_with_next_equals_a_per_key_scan(spark, rows):
    from hirelake.operators.ordered import with_next
    df = spark.createDataFrame([(k, t, t * 10) for k, t in rows], "k bigint, t bigint, v bigint")
    got = {(r.k, r.t): (r.next_v, r.has_next)
           for r in with_next(df, "k", ["t"], ["v"], partitions=4).collect()}
    want = {}
    for k, t in rows:
        later = sorted(u for kk, u in rows if kk == k and u > t)
        want[(k, t)] = (later[0] * 10 if later else None, bool(later))
    assert got == want
