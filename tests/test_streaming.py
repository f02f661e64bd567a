"""Streaming jobs: arrival order, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from hirelake.schemas import SCHEMAS
from hirelake.sources.streams import read_feed_stream
from hirelake.streaming.changes import StreamedApplications
from hirelake.streaming.intake import StreamedIntake
from hirelake.streaming.interviews import InterviewAlerts, InterviewStaging
from hirelake.streaming.runner import run_available
from hirelake.sources.stored import StoredTables
from tests import sample

D = dt.date
TS = dt.datetime


class Feed:
    """A folder that receives Parquet files of one feed, one file per delivery."""

    def __init__(self, spark, scratch, name):
        self.spark, self.name = spark, name
        self.folder = tempfile.mkdtemp(prefix=f"feed-{name}-", dir=scratch)
        self.n = 0

    def deliver(self, rows):
        self.n += 1
        (self.spark.createDataFrame(rows, SCHEMAS[self.name]).coalesce(1)
         .write.parquet(f"{self.folder}/part{self.n:03d}"))

    def stream(self):
        return read_feed_stream(self.spark, self.name, f"{self.folder}/*", max_files_per_trigger=1)


def test_interview_stream_keeps_the_earliest_record_across_restarts(spark, scratch):
    feed = Feed(spark, scratch, "raw_interviews")
    store = StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    cp = f"{store.root}/cp"
    job = InterviewStaging(store)
    later_first = [r for r in sample.INTERVIEWS if r[0] in (1003, 1012)]
    feed.deliver(later_first)
    run_available(feed.stream(), job.apply_batch, cp)
    assert sorted(r.interview_id for r in job.read().collect()) == [1003, 1012]
    rest = [r for r in sample.INTERVIEWS if r[0] not in (1003, 1012)]
    feed.deliver(rest[:7])
    feed.deliver(rest[7:] + [rest[0]])                    # a re-delivered record
    job = InterviewStaging(store)                         # restart from the checkpoint
    run_available(feed.stream(), job.apply_batch, cp)
    batch = spark.createDataFrame(rest[:3], SCHEMAS["raw_interviews"])
    job.apply_batch(batch, 99)                            # a replayed batch changes nothing
    got = sorted(r.interview_id for r in job.read().collect())
    want = sorted(r.interview_id for r in sample.models(spark)["stg_interviews"].collect())
    assert got == want


def test_alert_for_a_dropped_repeat_disappears(spark, scratch):
    feed = Feed(spark, scratch, "raw_interviews")
    store = StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    root = store.root
    job = InterviewAlerts(store, sample.applications(spark))
    feed.deliver([(1030, 103, D(2021, 12, 20), "No Show")])     # recorded later, arrives first
    run_available(feed.stream(), job.apply_batch, f"{root}/cp")
    assert [r.interview_id for r in job.read().collect()] == [1030]
    feed.deliver(sample.INTERVIEWS)
    run_available(feed.stream(), job.apply_batch, f"{root}/cp")
    assert [(r.interview_id, r.app_id) for r in job.read().collect()] == [(1008, 103)]


def _change(cid, app, op, decision, changed, ingested):
    image = (None, None, None, None, None) if op == "delete" else (
        1, "Junior", D(2024, 1, 10), decision, Decimal("1.00"))
    return (cid, app, op, *image, changed, ingested)


def test_change_stream_lets_no_older_change_win(spark, scratch):
    feed = Feed(spark, scratch, "application_changes")
    store = StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    root = store.root
    job = StreamedApplications(store, sample.applications(spark))
    feed.deliver([_change(1, 102, "update", D(2025, 7, 5), TS(2025, 7, 5), TS(2025, 7, 5)),
                  _change(2, 103, "delete", None, TS(2025, 7, 6), TS(2025, 7, 6))])
    run_available(feed.stream(), job.apply_batch, f"{root}/cp")
    feed.deliver([_change(3, 102, "update", None, TS(2025, 7, 1), TS(2025, 7, 25)),   # late, older
                  _change(4, 103, "update", D(2025, 1, 1), TS(2025, 7, 2), TS(2025, 7, 26)),
                  _change(1, 102, "update", D(2025, 7, 5), TS(2025, 7, 5), TS(2025, 7, 5))])
    job = StreamedApplications(store, sample.applications(spark))     # restart: the batches are kept
    run_available(feed.stream(), job.apply_batch, f"{root}/cp")
    got = {r.app_id: r.decision_date for r in job.read().collect()}
    assert 103 not in got
    assert got[102] == D(2025, 7, 5)
    assert len(got) == 6


def test_intake_stream_keeps_ids_across_redelivery(spark, scratch):
    feed = Feed(spark, scratch, "candidate_intake")
    store = StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    cands = sample.candidates(spark)
    rows = [(100 + i, TS(2025, 1, 1 + i), f"Person {i}", "LinkedIn", "2020-01-01")
            for i in range(4)]                             # made-up sign-ups for the test
    feed.deliver(rows[:2])
    run_available(feed.stream(), StreamedIntake(store, cands).apply_batch, f"{root}/cp")
    first = {r.intake_id: r.candidate_id for r in StreamedIntake(store, cands).read().collect()}
    feed.deliver(rows[1:] + [(104, TS(2025, 2, 1), None, "LinkedIn", "2020-01-01")])
    job = StreamedIntake(store, cands)
    run_available(feed.stream(), job.apply_batch, f"{root}/cp")
    job.apply_batch(spark.createDataFrame(rows, SCHEMAS["candidate_intake"]), 7)   # replay
    got = {r.intake_id: r.candidate_id for r in job.read().collect()}
    assert sorted(got) == [100, 101, 102, 103]
    assert all(got[k] == v for k, v in first.items())
    assert len(set(got.values())) == 4 and min(got.values()) > 15
    assert [r.intake_id for r in job.rejected().collect()] == [104]


def test_a_second_store_gets_the_whole_feed(spark, scratch):
    from hirelake.streaming import jobs
    from tests.landed import land
    tables = {"raw_candidates": sample.CANDIDATES, "raw_interviews": sample.INTERVIEWS,
              "raw_applications": [(*r, Decimal("1.00")) for r in sample.APPLICATIONS],
              "application_changes": [_change(1, 102, "delete", None, TS(2025, 7, 5), TS(2025, 7, 5))],
              "candidate_intake": [(100, TS(2025, 1, 1), "Made-up Person", "LinkedIn", "2020-01-01")]}
    landed = land(spark, scratch, tables)
    for job, rows in ((jobs.interviews_stream_dedup, 9), (jobs.interview_alerts_stream, 1),
                      (jobs.application_changes_stream_merge, 6), (jobs.candidate_intake_stream_append, 1)):
        for _ in range(2):
            store = StoredTables(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
            assert job(spark, landed, store).count() == rows, job.__name__
