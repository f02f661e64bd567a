"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder of landed tables (``<name>.parquet`` each).
Parameters such as ``as_of`` default to the run's current date; jobs that
store results write under the session's warehouse folder, in a sub-folder
per landed dataset.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import alerts, audits, changes, data_tests, decisions, intake, process, reports, restatements
from hirelake.plans import mart as mart_plans
from hirelake.plans.constraints import load_constraint_violations as _constraints
from hirelake.plans.models import MART, Models

AsOf = _dt.date | str | None


def _models(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> Models:
    return Models(spark, tables_dir, as_of)


# Staging and mart -----------------------------------------------------------

def stg_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged candidates: the landed rows unchanged."""
    return _models(spark, tables_dir)["stg_candidates"]


def stg_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged applications: the landed rows unchanged."""
    return _models(spark, tables_dir)["stg_applications"]


def stg_interviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged interviews: the lowest interview_id per (app_id, interview_date, outcome)."""
    return _models(spark, tables_dir)["stg_interviews"]


def passed_interview_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed interviews per app_id among staged interviews."""
    return mart_plans.passed_interview_counts(_models(spark, tables_dir)["stg_interviews"])


def dm_hiring_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hiring mart: one row per matching application and candidate row."""
    return _models(spark, tables_dir)[MART]


def hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided mart rows whose application has no interview rejected."""
    return _models(spark, tables_dir)["hires"]


# Reports --------------------------------------------------------------------

def monthly_active_applications(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Applications active in each month; open ones run to as_of."""
    return _models(spark, tables_dir, as_of)["monthly_active_applications"]


def active_month_spine(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The months of the active-applications report."""
    return reports.active_month_spine(_models(spark, tables_dir)["stg_applications"], as_of)


def cumulative_hires_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and running hires per source, gap-filled from January of the first hire year."""
    return _models(spark, tables_dir)["cumulative_hires_by_source"]


def cumulative_hires_by_role_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and running hires per role level, gap-filled like the per-source report."""
    m = _models(spark, tables_dir)
    return reports.cumulative_hires_by_role_level(m[MART], m["stg_interviews"])


def monthly_active_by_source(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Active mart rows per source and month, zero-filled."""
    return reports.monthly_active_by_source(_models(spark, tables_dir)[MART], as_of)


def hire_rate_by_role_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of decided mart rows that are hires, per role level."""
    m = _models(spark, tables_dir)
    return reports.hire_rate_by_role_level(m[MART], m["stg_interviews"])


def salary_by_role_and_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected salary statistics of decided rows per role level, hires against non-hires."""
    m = _models(spark, tables_dir)
    return reports.salary_by_role_and_hire(m[MART], m["stg_interviews"])


def passed_interviews_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, decisions and hires per number of passed interviews."""
    m = _models(spark, tables_dir)
    return reports.passed_interviews_distribution(m[MART], m["stg_interviews"])


def time_to_decision_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile days to decision per source."""
    return reports.time_to_decision_quantiles(_models(spark, tables_dir)[MART])


def approx_distinct_candidates_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct applying candidates per applied month."""
    return reports.approx_distinct_candidates_by_month(_models(spark, tables_dir)["stg_applications"])


def salary_quantiles_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles per role level."""
    return reports.salary_quantiles_by_role(_models(spark, tables_dir)["stg_applications"])


def application_interview_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged application: interview counts by outcome, first and last dates."""
    m = _models(spark, tables_dir)
    return reports.application_interview_summary(m["stg_applications"], m["stg_interviews"])


def time_to_decision_by_source_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum days to decision per source and role level."""
    return reports.time_to_decision_by_source_role(_models(spark, tables_dir)[MART])


def applications_by_month_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per applied month and role level."""
    return reports.applications_by_month_role(_models(spark, tables_dir)["stg_applications"])


def decisions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided mart rows and hires per decision month."""
    m = _models(spark, tables_dir)
    return reports.decisions_by_month(m[MART], m["stg_interviews"])


def interview_outcomes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged interviews per month and outcome."""
    return reports.interview_outcomes_by_month(_models(spark, tables_dir)["stg_interviews"])


def source_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: applications, those with a passed interview, decided ones and hires."""
    m = _models(spark, tables_dir)
    return reports.source_funnel(m[MART], m["stg_interviews"])


def candidate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate: applications, open ones, hires, first and last applied dates."""
    m = _models(spark, tables_dir)
    return reports.candidate_history(m[MART], m["stg_interviews"])


def repeat_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates hired through two or more applications."""
    m = _models(spark, tables_dir)
    return reports.repeat_hires(m[MART], m["stg_interviews"])


def open_application_aging(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Open applications by days open on the as-of date."""
    return reports.open_application_aging(_models(spark, tables_dir)["stg_applications"], as_of)


def interview_load_top_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 applications with the most staged interviews."""
    return reports.interview_load_top_applications(_models(spark, tables_dir)["stg_interviews"])


def time_to_first_interview_by_source_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from applying to the first interview per source and role level."""
    m = _models(spark, tables_dir)
    return reports.time_to_first_interview_by_source_role(m[MART], m["stg_interviews"])


def interview_outcome_shares_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of interviews passed, rejected and missed per source."""
    m = _models(spark, tables_dir)
    return reports.interview_outcome_shares_by_source(m[MART], m["stg_interviews"])


def cohort_hire_rates_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and applied-month cohort: hires decided within 30, 90 and 180 days."""
    m = _models(spark, tables_dir)
    return reports.cohort_hire_rates_by_source(m[MART], m["stg_interviews"])


def duplicate_interview_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, staged and removed interview rows per interview month."""
    return reports.duplicate_interview_rate_by_month(_models(spark, tables_dir)["raw_interviews"])


# Alerts and data tests ------------------------------------------------------

def interview_before_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert: staged interviews dated before their application."""
    m = _models(spark, tables_dir)
    return alerts.interview_before_application(m["stg_interviews"], m["stg_applications"])


def decision_before_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert: applications decided before they were made."""
    return alerts.decision_before_application(_models(spark, tables_dir)["stg_applications"])


def orphan_interviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert: staged interviews whose application does not exist."""
    m = _models(spark, tables_dir)
    return alerts.orphan_interviews(m["stg_interviews"], m["stg_applications"])


def orphan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert: staged applications whose candidate does not exist."""
    m = _models(spark, tables_dir)
    return alerts.orphan_applications(m["stg_applications"], m["stg_candidates"])


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four alerts in one result."""
    m = _models(spark, tables_dir)
    return alerts.quality_alerts(m["stg_candidates"], m["stg_applications"], m["stg_interviews"])


def raw_interview_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interview keys recorded more than once in the raw interviews."""
    return audits.raw_interview_duplicate_keys(_models(spark, tables_dir)["raw_interviews"])


def interview_dedup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeated interview key: the kept id and what staging removes."""
    return audits.interview_dedup_audit(_models(spark, tables_dir)["raw_interviews"])


def conflicting_candidate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids delivered with more than one different profile."""
    return audits.conflicting_candidate_profiles(_models(spark, tables_dir)["raw_candidates"])


def unique_key_violations(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Repeated values of every column declared unique."""
    return data_tests.unique_key_violations(_models(spark, tables_dir, as_of))


def not_null_violations(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Null counts of every column declared not null."""
    return data_tests.not_null_violations(_models(spark, tables_dir, as_of))


def accepted_values_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared source and outcome domains."""
    return data_tests.accepted_values_violations(_models(spark, tables_dir))


def relationship_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose foreign key has no parent."""
    return data_tests.relationship_violations(_models(spark, tables_dir))


def data_test_suite(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """All 35 declared data tests, graded pass, warn or fail."""
    return data_tests.run_data_test_suite(spark, _models(spark, tables_dir, as_of))


def load_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a constrained load of the raw tables would refuse, per constraint."""
    m = _models(spark, tables_dir)
    return _constraints({n: m[n] for n in ("raw_candidates", "raw_applications", "raw_interviews")})


# Interviewers and offers -----------------------------------------------------

def interviewer_load_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interviews held per interviewer and month."""
    m = _models(spark, tables_dir)
    return reports.interviewer_load_by_month(m["stg_interviews"], m["interview_panels"])


def offer_acceptance_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers made, accepted and declined per recruiting source."""
    m = _models(spark, tables_dir)
    return decisions.offer_acceptance_funnel(m[MART], m["application_decisions"])


def undecided_share_by_age(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of applications still undecided so many days after applying, per source."""
    return process.undecided_share_by_age(_models(spark, tables_dir)[MART], as_of)


def hire_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly hire figures that changes received later have revised, per published report."""
    m = _models(spark, tables_dir)
    return restatements.hire_report_restatements(m["raw_candidates"], m["raw_applications"], m["stg_interviews"], m["application_changes"])


def hire_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred hires against accepted offers, per recruiting source."""
    m = _models(spark, tables_dir)
    return decisions.hire_rule_audit(m[MART], m["raw_interviews"], m["application_decisions"])


# Change feed ----------------------------------------------------------------

def application_changes_merge_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged applications, computed without storing them."""
    m = _models(spark, tables_dir)
    return changes.merge_changes(m["raw_applications"], m["application_changes"])


def application_snapshot_as_of(spark: SparkSession, tables_dir: str,
                               at: _dt.datetime | str | None = None) -> DataFrame:
    """The applications as they stood at instant ``at`` (default: now)."""
    m = _models(spark, tables_dir)
    return changes.snapshot_as_of(m["raw_applications"], m["application_changes"], at)


def application_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each application from the change feed, with validity intervals."""
    return changes.application_history(_models(spark, tables_dir)["application_changes"])


def reopened_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided applications that a later change reopened."""
    m = _models(spark, tables_dir)
    return changes.reopened_applications(m["raw_applications"], m["application_changes"])


def change_feed_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, re-delivered, tied and unknown-target change records."""
    m = _models(spark, tables_dir)
    return changes.change_feed_faults(m["raw_applications"], m["application_changes"])


def _merged_models(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> Models:
    m = _models(spark, tables_dir, as_of)
    m.replace("stg_applications", changes.merge_changes(m["raw_applications"], m["application_changes"]))
    return m


def mart_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the change feed adds to, removes from and alters in the hiring mart.

    Both marts are built for the applications that the feed names; the others are the same in both.
    """
    before, after = _models(spark, tables_dir), _models(spark, tables_dir)
    landed, merged = changes.before_and_after(before["raw_applications"], before["application_changes"])
    before.replace("stg_applications", landed)
    after.replace("stg_applications", merged)
    return changes.mart_change_report(before[MART], after[MART])


def monthly_active_after_changes(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The active-applications report over the merged applications."""
    return _merged_models(spark, tables_dir, as_of)["monthly_active_applications"]


def cumulative_hires_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative-hires report over the merged applications."""
    return _merged_models(spark, tables_dir)["cumulative_hires_by_source"]


# Intake ---------------------------------------------------------------------

def candidate_intake_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sign-ups with the first failing validation rule, if any."""
    return intake.conform_intake(_models(spark, tables_dir)["candidate_intake"])


def candidate_id_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New candidate ids for accepted sign-ups, in order of arrival."""
    m = _models(spark, tables_dir)
    accepted = intake.accepted_signups(intake.conform_intake(m["candidate_intake"]))
    return intake.assign_candidate_ids(accepted, m["raw_candidates"]).select("intake_id", "candidate_id")


def intake_duplicate_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys shared by several sign-ups."""
    return intake.intake_duplicate_signups(_models(spark, tables_dir)["candidate_intake"])


# Jobs that store results -----------------------------------------------------

def source_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored columns and types of each landed table against the declared schemas."""
    from hirelake.sources.schema_check import source_schema_check as check
    return check(spark, tables_dir)


def raw_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw tables and store them only if every constraint holds."""
    from hirelake.jobs.warehouse import raw_warehouse_load as job
    return job(spark, tables_dir)


def raw_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sound raw records, and the others aside with their reasons."""
    from hirelake.jobs.deliveries import raw_quarantine_load as job
    return job(spark, tables_dir)


def decision_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the decision log with typed dates and salaries, and untypable rows aside."""
    from hirelake.jobs.deliveries import decision_delivery_load as job
    return job(spark, tables_dir)


def candidate_retention_purge(spark: SparkSession, tables_dir: str, cutoff: AsOf = None) -> DataFrame:
    """Clear the stored names of candidates without activity since ``cutoff`` (default: two years ago)."""
    from hirelake.jobs.retention import candidate_retention_purge as job
    return job(spark, tables_dir, cutoff)


def report_export(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write both monthly reports as text files in reading order."""
    from hirelake.jobs.export import report_export as job
    return job(spark, tables_dir, as_of)


def staging_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three staging tables together, replacing earlier contents."""
    from hirelake.jobs.warehouse import staging_refresh as job
    return job(spark, tables_dir)


def hiring_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the hiring mart (full refresh) and return the stored rows."""
    from hirelake.jobs.warehouse import hiring_mart_refresh as job
    return job(spark, tables_dir)


def layer_views_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six model views by layer and count their rows."""
    from hirelake.jobs.warehouse import layer_views_publish as job
    return job(spark, tables_dir)


def warehouse_full_run(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Build and store staging, mart, alerts, tests and both reports in one run."""
    from hirelake.jobs.warehouse import warehouse_full_run as job
    return job(spark, tables_dir, as_of)


def application_changes_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the applications merged with the change feed."""
    from hirelake.jobs.changes import application_changes_merge as job
    return job(spark, tables_dir)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored mart up to date with changes not yet applied."""
    from hirelake.jobs.changes import incremental_mart_refresh as job
    return job(spark, tables_dir)


def candidates_after_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate table after the sign-up append: landed rows plus appended ones."""
    from hirelake.jobs.intake import candidate_intake_append as append, candidate_table
    append(spark, tables_dir)
    return candidate_table(spark, tables_dir)


def candidate_intake_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append accepted sign-ups to the candidate table, once each."""
    from hirelake.jobs.intake import candidate_intake_append as job
    return job(spark, tables_dir)


def process_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count which step follows which in the applications' timelines."""
    from hirelake.jobs.releases import process_transitions as job
    return job(spark, tables_dir)


def staging_value_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the staging tables with misspelt sources, role levels and outcomes repaired."""
    from hirelake.jobs.releases import staging_value_repair as job
    return job(spark, tables_dir)


def mart_anonymous_release(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Store the mart's rows that no reader can trace to fewer than ``k`` candidates."""
    from hirelake.jobs.releases import mart_anonymous_release as job
    return job(spark, tables_dir, k)


# Streaming jobs --------------------------------------------------------------

def interviews_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage interviews from a stream of raw interview records."""
    from hirelake.streaming.jobs import interviews_stream_dedup as job
    return job(spark, tables_dir)


def interview_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise interview-before-application alerts from a stream of interviews."""
    from hirelake.streaming.jobs import interview_alerts_stream as job
    return job(spark, tables_dir)


def application_changes_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stored applications current from the change stream."""
    from hirelake.streaming.jobs import application_changes_stream_merge as job
    return job(spark, tables_dir)


def candidate_intake_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append sign-ups from a stream, each once, with new candidate ids."""
    from hirelake.streaming.jobs import candidate_intake_stream_append as job
    return job(spark, tables_dir)


# Model -----------------------------------------------------------------------

def hire_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hire probabilities of open applications from a model of decided ones."""
    from hirelake.plans.model import hire_outcome_model as fit_and_score
    m = _models(spark, tables_dir)
    return fit_and_score(m[MART], m["stg_applications"], m["stg_interviews"])
