"""Rules the sample does not exercise, each on a few rows built here."""

from __future__ import annotations

import datetime as dt

from hirelake.plans import alerts, data_tests
from hirelake.plans.constraints import load_constraint_violations
from hirelake.plans.models import MART
from hirelake.plans.reports import monthly_active_applications
from tests.sample import applications, models

D = dt.date
CANDS = [(1, "Ana Lima", "LinkedIn", D(2020, 1, 1)), (2, "Ben Ortiz", "Referral", D(2020, 1, 1))]


def _hires(m):
    return sorted(r.app_id for r in m["hires"].collect())


def test_decided_without_interviews_or_only_no_shows_is_a_hire(spark):
    apps = [(1, 1, "Junior", D(2024, 1, 1), D(2024, 2, 1)), (2, 1, "Junior", D(2024, 1, 1), D(2024, 2, 1))]
    ints = [(10, 2, D(2024, 1, 5), "No Show")]
    m = models(spark, cands=CANDS, apps=apps, ints=ints)
    assert _hires(m) == [1, 2]
    assert {r.app_id: r.passed_interviews_count for r in m[MART].collect()} == {1: 0, 2: 0}


def test_any_exact_rejection_disqualifies_but_variants_do_not(spark):
    apps = [(1, 1, "Junior", D(2024, 1, 1), D(2024, 2, 1)),
            (2, 1, "Junior", D(2024, 1, 1), D(2024, 2, 1)),
            (3, 1, "Junior", D(2024, 1, 1), D(2024, 2, 1))]
    ints = [(10, 1, D(2024, 3, 1), "Rejected"),                       # after the decision
            (11, 2, D(2024, 1, 5), "Passed"), (12, 2, D(2024, 1, 5), "Rejected"),  # same day
            (13, 3, D(2024, 1, 5), "REJECTED"), (14, 3, D(2024, 1, 6), "passed")]
    m = models(spark, cands=CANDS, apps=apps, ints=ints)
    assert _hires(m) == [3]
    assert m["stg_interviews"].where("app_id = 2").count() == 2
    assert {r.app_id: r.passed_interviews_count for r in m[MART].collect()}[3] == 0


def test_lowest_id_wins_whatever_the_input_order(spark):
    ints = [(30, 1, D(2024, 1, 5), "Passed"), (20, 1, D(2024, 1, 5), "Passed"),
            (20, 1, D(2024, 1, 5), "Passed"), (25, None, D(2024, 1, 5), None),
            (24, None, D(2024, 1, 5), None)]
    m = models(spark, cands=CANDS, apps=[(1, 1, "Junior", D(2024, 1, 1), None)], ints=ints)
    assert sorted(r.interview_id for r in m["stg_interviews"].collect()) == [20, 24]


def test_dates_on_the_applied_day_are_not_flagged(spark):
    apps = [(1, 1, "Junior", D(2024, 3, 20), D(2024, 3, 20))]
    ints = [(10, 1, D(2024, 3, 20), "Passed")]
    m = models(spark, cands=CANDS, apps=apps, ints=ints)
    assert alerts.interview_before_application(m["stg_interviews"], m["stg_applications"]).count() == 0
    assert alerts.decision_before_application(m["stg_applications"]).count() == 0


def test_decisions_before_applying(spark):
    apps = [(1, 1, "Junior", D(2024, 3, 20), D(2024, 3, 5)),
            (2, 1, "Junior", D(2024, 3, 20), D(2024, 1, 5))]
    m = models(spark, cands=CANDS, apps=apps, ints=[])
    assert alerts.decision_before_application(m["stg_applications"]).count() == 2
    assert {r.app_id: r.time_to_decision_days for r in m[MART].collect()}[1] == -15
    active = {r.report_month: r.active_application_count
              for r in monthly_active_applications(m["stg_applications"], "2024-03-31").collect()}
    assert active == {D(2024, 3, 1): 1}          # the spine starts at the first applied month


def test_as_of_closes_open_rows_but_later_dates_extend_the_range(spark):
    apps = [(1, 1, "Junior", D(2024, 1, 10), None),        # open: runs to as_of (March)
            (2, 1, "Junior", D(2024, 5, 10), None),        # open, applied after as_of
            (3, 1, "Junior", D(2024, 2, 10), D(2024, 6, 2))]  # decided after as_of
    got = {r.report_month.month: r.active_application_count
           for r in monthly_active_applications(applications(spark, apps), "2024-03-15").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1}


def test_idle_month_and_no_input(spark):
    apps = [(1, 1, "Junior", D(2024, 1, 10), D(2024, 1, 20)),
            (2, 1, "Junior", D(2024, 3, 10), D(2024, 3, 20))]
    got = {r.report_month.month: r.active_application_count
           for r in monthly_active_applications(applications(spark, apps), "2024-03-31").collect()}
    assert got == {1: 1, 2: 0, 3: 1}
    assert monthly_active_applications(applications(spark, []), "2024-03-31").count() == 0
    assert models(spark, cands=CANDS, apps=[], ints=[])["cumulative_hires_by_source"].count() == 0


def test_hire_spine_starts_in_january_and_never_resets(spark):
    apps = [(1, 1, "Junior", D(2023, 10, 1), D(2023, 11, 5)),
            (2, 1, "Junior", D(2024, 1, 1), D(2024, 2, 5)),
            (3, 1, "Junior", D(2024, 1, 1), D(2024, 2, 6))]     # one candidate hired three times
    rows = models(spark, cands=CANDS, apps=apps, ints=[])["cumulative_hires_by_source"].collect()
    assert len(rows) == 14 and {r.source for r in rows} == {"LinkedIn"}   # Referral has no hire
    last = max(rows, key=lambda r: r.hire_month)
    assert (last.hire_month, last.monthly_hires, last.cumulative_hires) == (D(2024, 2, 1), 2, 3)


def test_unknown_and_null_candidates(spark):
    apps = [(1, 99, "Junior", D(2024, 1, 1), None), (2, None, "Junior", D(2024, 1, 1), None)]
    ints = [(10, None, D(2024, 1, 5), "Passed")]
    m = models(spark, cands=CANDS, apps=apps, ints=ints)
    assert m[MART].count() == 0
    orphans = {r.app_id for r in alerts.orphan_applications(m["stg_applications"],
                                                            m["stg_candidates"]).collect()}
    assert orphans == {1, 2}
    rel = data_tests.relationship_violations(m).collect()
    assert [(r.relation_name, r.row_id) for r in rel] == [("raw_applications", 1)]
    assert alerts.orphan_interviews(m["stg_interviews"], m["stg_applications"]).count() == 1
    assert monthly_active_applications(m["stg_applications"], "2024-01-31").first()[1] == 2


def test_accepted_values_are_exact_and_nulls_pass(spark):
    ints = [(10, 1, D(2024, 1, 5), "passed"), (11, 1, D(2024, 1, 6), None),
            (12, 1, D(2024, 1, 7), "Passed")]
    m = models(spark, cands=CANDS + [(3, "C", "LinkedIn ", D(2020, 1, 1))],
               apps=[(1, 1, "Junior", D(2024, 1, 1), None)], ints=ints)
    got = {(r.relation_name, r.value): r.cnt for r in data_tests.accepted_values_violations(m).collect()}
    assert got == {("raw_interviews", "passed"): 1, ("raw_candidates", "LinkedIn "): 1}


def test_load_constraints_count_refused_rows(spark):
    cands = CANDS + [(2, "x" * 151, None, D(2020, 1, 1)), (2, "x" * 151, None, D(2020, 1, 1))]
    ints = [(10, 1, D(2024, 1, 5), None), (10, 1, D(2024, 1, 5), None), (11, 5, D(2024, 1, 5), "Passed")]
    m = models(spark, cands=cands, apps=[(1, 1, "Junior", D(2024, 1, 1), None)], ints=ints)
    got = {(r.table_name, r.constraint_name, r.column_name): r.violations
           for r in load_constraint_violations({n: m[n] for n in
                                                ("raw_candidates", "raw_applications",
                                                 "raw_interviews")}).collect()}
    assert len(got) == 19
    assert got[("raw_candidates", "primary_key", "candidate_id")] == 2
    assert got[("raw_candidates", "max_length", "full_name")] == 2
    assert got[("raw_candidates", "not_null", "source")] == 2
    assert got[("raw_interviews", "not_null", "outcome")] == 2
    assert got[("raw_interviews", "primary_key", "interview_id")] == 1
    assert got[("raw_interviews", "foreign_key", "app_id")] == 1
    assert got[("raw_applications", "foreign_key", "candidate_id")] == 0
