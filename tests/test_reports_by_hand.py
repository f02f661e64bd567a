"""Reports on the sample, each with its whole result worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hirelake.plans import reports
from hirelake.plans.models import MART
from tests.sample import day, models

PAY = Decimal("50000.00")

EXPECTED = {
    "hire_rate_by_role_level": [("Executive", 2, 2, 1.0), ("Junior", 1, 0, 0.0), ("Senior", 2, 2, 1.0)],
    "salary_by_role_and_hire": [("Executive", True, 2, 50000.0, PAY, PAY), ("Junior", False, 1, 50000.0, PAY, PAY), ("Senior", True, 2, 50000.0, PAY, PAY)],
    "passed_interviews_distribution": [(0, 3, 1, 1), (1, 2, 2, 2), (2, 2, 2, 1)],
    "decisions_by_month": [(day("2021-12-01"), 1, 1), (day("2022-01-01"), 1, 1), (day("2022-02-01"), 2, 1), (day("2022-03-01"), 1, 1)],
    "source_funnel": [("Career Page", 1, 1, 1, 1), ("LinkedIn", 3, 1, 2, 1), ("Referral", 3, 2, 2, 2)],
    "candidate_history": [
        (11, 2, 0, 2, day("2021-11-08"), day("2022-01-05")), (12, 2, 0, 1, day("2021-12-01"), day("2022-02-21")),
        (13, 1, 1, 0, day("2021-12-27"), day("2021-12-27")), (14, 1, 0, 1, day("2022-01-17"), day("2022-01-17")),
        (15, 1, 1, 0, day("2022-03-02"), day("2022-03-02"))],
    "repeat_hires": [(11, 2, day("2021-12-20"), day("2022-03-09"))],
    "time_to_first_interview_by_source_role": [
        ("Career Page", "Executive", 1, 7.0, 7, 7), ("LinkedIn", "Junior", 1, 12.0, 12, 12), ("Referral", "Executive", 1, 28.0, 28, 28),
        ("Referral", "Junior", 1, -7.0, -7, -7), ("Referral", "Senior", 1, 7.0, 7, 7)],
    "interview_outcome_shares_by_source": [("Career Page", 1, 1.0, 0.0, 0.0), ("LinkedIn", 3, 2 / 3, 1 / 3, 0.0), ("Referral", 5, 0.6, 0.0, 0.4)],
    "cohort_hire_rates_by_source": [
        ("Career Page", day("2022-01-01"), 1, 1, 1, 1, 1.0), ("LinkedIn", day("2021-12-01"), 1, 0, 0, 0, 0.0),
        ("LinkedIn", day("2022-02-01"), 1, 1, 1, 1, 1.0), ("LinkedIn", day("2022-03-01"), 1, 0, 0, 0, 0.0),
        ("Referral", day("2021-11-01"), 1, 0, 1, 1, 1.0), ("Referral", day("2021-12-01"), 1, 0, 0, 0, 0.0),
        ("Referral", day("2022-01-01"), 1, 0, 1, 1, 1.0)],
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", EXPECTED)
def test_reports_on_mart_and_interviews(spark, name):
    m = models(spark)
    assert rows(getattr(reports, name)(m[MART], m["stg_interviews"])) == EXPECTED[name]


def test_reports_on_one_table(spark):
    m = models(spark)
    assert rows(reports.time_to_decision_by_source_role(m[MART])) == [
        ("Career Page", "Executive", 1, 14.0, 14, 14), ("LinkedIn", "Junior", 1, 75.0, 75, 75), ("LinkedIn", "Senior", 1, 4.0, 4, 4),
        ("Referral", "Executive", 1, 63.0, 63, 63), ("Referral", "Senior", 1, 42.0, 42, 42)]
    assert rows(reports.interview_outcomes_by_month(m["stg_interviews"])) == [
        (day("2021-11-01"), "Passed", 2), (day("2021-12-01"), "No Show", 1), (day("2021-12-01"), "Passed", 1), (day("2022-01-01"), "Passed", 2),
        (day("2022-01-01"), "Rejected", 1), (day("2022-02-01"), "No Show", 1), (day("2022-02-01"), "Passed", 1)]
    assert rows(reports.interview_load_top_applications(m["stg_interviews"])) == [(101, 2, 2), (102, 3, 1), (103, 1, 4), (104, 1, 5), (107, 2, 3)]
    assert rows(reports.duplicate_interview_rate_by_month(m["raw_interviews"])) == [
        (day("2021-11-01"), 3, 2, 1, 1 / 3), (day("2021-12-01"), 2, 2, 0, 0.0), (day("2022-01-01"), 4, 3, 1, 0.25), (day("2022-02-01"), 3, 2, 1, 1 / 3)]
    assert rows(reports.open_application_aging(m["stg_applications"], "2022-04-10")) == [
        ("31-90", 1, day("2022-03-02")), ("91-180", 1, day("2021-12-27"))]


def test_cumulative_hires_by_role_level(spark):
    m = models(spark)
    found = rows(reports.cumulative_hires_by_role_level(m[MART], m["stg_interviews"]))
    assert len(found) == 2 * 15
    assert [r for r in found if r[2]] == [
        ("Executive", day("2022-01-01"), 1, 1), ("Executive", day("2022-03-01"), 1, 2),
        ("Senior", day("2021-12-01"), 1, 1), ("Senior", day("2022-02-01"), 1, 2)]
