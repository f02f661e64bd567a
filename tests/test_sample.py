"""Results on the sample, worked out by hand."""

from __future__ import annotations

from hirelake.plans import alerts, data_tests
from hirelake.plans.models import MART
from tests.sample import INTERVIEWS, REPEATED, day, models


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_staging_drops_repeated_records(spark):
    assert {i for i, in rows(models(spark)["stg_interviews"], "interview_id")} == {r[0] for r in INTERVIEWS} - REPEATED


def test_mart(spark):
    assert rows(models(spark)[MART], "app_id", "time_to_decision_days", "passed_interviews_count") == [
        (101, 42, 2), (102, 75, 2), (103, None, 0), (104, 14, 1), (105, 4, 0), (106, None, 0), (107, 63, 1)]


def test_hires(spark):
    assert rows(models(spark)["hires"], "app_id") == [(101,), (104,), (105,), (107,)]


def test_active_applications_follow_the_as_of_date(spark):
    months = [day(f"{m}-01") for m in ("2021-11", "2021-12", "2022-01", "2022-02", "2022-03", "2022-04")]
    active = "report_month", "active_application_count"
    assert rows(models(spark)["monthly_active_applications"], *active) == list(zip(months, [1, 3, 4, 4, 3, 2]))
    later = rows(models(spark, as_of="2022-07-01")["monthly_active_applications"], *active)
    assert len(later) == 9 and later[-1] == (day("2022-07-01"), 2)


def test_cumulative_hires(spark):
    found = rows(models(spark)["cumulative_hires_by_source"], "source", "hire_month", "monthly_hires", "cumulative_hires")
    assert len(found) == 3 * 15                            # from January 2021 to March 2022
    assert [r for r in found if r[2]] == [
        ("Career Page", day("2022-01-01"), 1, 1), ("LinkedIn", day("2022-02-01"), 1, 1),
        ("Referral", day("2021-12-01"), 1, 1), ("Referral", day("2022-03-01"), 1, 2)]
    assert ("Referral", day("2022-02-01"), 0, 1) in found and ("LinkedIn", day("2021-01-01"), 0, 0) in found


def test_alerts(spark):
    m = models(spark)
    early = alerts.interview_before_application(m["stg_interviews"], m["stg_applications"])
    assert rows(early, "interview_id", "app_id", "interview_date", "applied_date") == [(1008, 103, day("2021-12-20"), day("2021-12-27"))]
    assert alerts.decision_before_application(m["stg_applications"]).count() == 0
    assert alerts.orphan_interviews(m["stg_interviews"], m["stg_applications"]).count() == 0
    assert alerts.orphan_applications(m["stg_applications"], m["stg_candidates"]).count() == 0


def test_suite_warns_of_the_early_interview_alone(spark):
    found = {r.check_name: (r.status, r.failures) for r in data_tests.data_test_suite(spark, models(spark)).collect()}
    assert len(found) == 35
    assert found.pop("interview_not_before_application") == ("warn", 1)
    assert set(found.values()) == {("pass", 0)}
