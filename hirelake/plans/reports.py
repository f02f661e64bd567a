"""Monthly reports and summaries over staging and the mart.

Every report aggregates before it joins: the inputs are reduced to one row
per (group, month) or per application first, and spines, grids and running
totals are built from those small results.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column, month_start, year_start
from hirelake.operators.timeline import active_by_month, fill_months, month_spine
from hirelake.plans.mart import with_hire_flag
from hirelake.schemas import NO_SHOW, OUTCOME_VALUES, PASSED, REJECTED

AsOf = _dt.date | str | None


def _active_months(df: DataFrame, as_of: AsOf) -> DataFrame:
    """Start month of applied_date and end month of decision_date, or of as_of when open."""
    return df.withColumn("__s", month_start("applied_date")).withColumn(
        "__e", month_start(F.coalesce(F.col("decision_date"), as_of_column(as_of))))


def monthly_active_applications(stg_applications: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Applications active in each month of the data's range; open ones run to as_of."""
    df = _active_months(stg_applications, as_of).select("__s", "__e")
    return active_by_month(df, "__s", "__e", "report_month", "active_application_count")


def active_month_spine(stg_applications: DataFrame, as_of: AsOf = None) -> DataFrame:
    """The months of ``monthly_active_applications``, without counts."""
    df = _active_months(stg_applications, as_of)
    bounds = df.agg(F.min("__s").alias("lo"), F.greatest(F.max("__e"), F.max("__s")).alias("hi"))
    return month_spine(bounds, "lo", "hi", "report_month")


def monthly_active_by_source(mart: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Active mart rows per (source, month), every source over the shared spine."""
    df = _active_months(mart, as_of).select("source", "__s", "__e")
    return active_by_month(df, "__s", "__e", "report_month", "active_application_count",
                           groups=["source"])


def interviewer_load_by_month(stg_interviews: DataFrame, panels: DataFrame) -> DataFrame:
    """Staged interviews per interviewer and month; one with several interviewers counts for each."""
    held = panels.where(F.col("interviewer_id").isNotNull()).select("interview_id", "interviewer_id").distinct()
    return (stg_interviews.select("interview_id", month_start("interview_date").alias("interview_month"))
            .join(held, "interview_id").groupBy("interviewer_id", "interview_month")
            .agg(F.count(F.lit(1)).alias("interviews")))


def cumulative_by_month(events: DataFrame, group: str, date_col: str,
                        month_name: str = "hire_month") -> DataFrame:
    """Monthly and running counts per group, gap-filled over a shared month range.

    Months run from 1 January of the year of the earliest date through the
    month of the latest. Every group value present gets every month; a null
    group value never matches a count, so its counts are 0. Totals never
    reset. The input is read once, by the per-(group, month) count.
    """
    counts = (events.select(group, month_start(date_col).alias("__m"))
              .groupBy(group, "__m")
              .agg(F.count(F.lit(1)).alias("__all"))
              .withColumn("__n", F.when(F.col(group).isNotNull(), F.col("__all")).otherwise(0)))
    everything = Window.partitionBy()
    lo = year_start(F.min("__m").over(everything))
    hi = F.max("__m").over(everything)
    return fill_months(counts, [group], "__m", "__n", lo, hi, month_name,
                       "monthly_hires", "cumulative_hires")


def cumulative_hires_by_source(hires: DataFrame) -> DataFrame:
    return cumulative_by_month(hires, "source", "decision_date")


def cumulative_hires_by_role_level(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    flagged = with_hire_flag(mart, interviews).where("is_hire")
    return cumulative_by_month(flagged, "role_level", "decision_date")


def hire_rate_by_role_level(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    decided = with_hire_flag(mart, interviews).where(F.col("decision_date").isNotNull())
    return (decided.groupBy("role_level")
            .agg(F.count(F.lit(1)).alias("decided"),
                 F.count_if("is_hire").cast("long").alias("hires"))
            .withColumn("hire_rate", F.col("hires") / F.col("decided")))


def salary_by_role_and_hire(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    decided = with_hire_flag(mart, interviews).where(F.col("decision_date").isNotNull())
    return (decided.groupBy("role_level", "is_hire")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.avg("expected_salary").cast("double").alias("avg_expected_salary"),
                 F.min("expected_salary").alias("min_expected_salary"),
                 F.max("expected_salary").alias("max_expected_salary")))


def passed_interviews_distribution(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    flagged = with_hire_flag(mart, interviews)
    return (flagged.groupBy("passed_interviews_count")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("decision_date").isNotNull()).cast("long").alias("decided"),
                 F.count_if("is_hire").cast("long").alias("hires")))


def time_to_decision_quantiles(mart: DataFrame) -> DataFrame:
    decided = mart.where(F.col("decision_date").isNotNull())
    out = decided.groupBy("source").agg(
        F.count(F.lit(1)).alias("decided"),
        F.percentile_approx("time_to_decision_days", [0.5, 0.9, 0.99], 10000).alias("__p"))
    return out.select("source", "decided", F.col("__p")[0].alias("p50_days"),
                      F.col("__p")[1].alias("p90_days"), F.col("__p")[2].alias("p99_days"))


def salary_quantiles_by_role(stg_applications: DataFrame) -> DataFrame:
    out = stg_applications.groupBy("role_level").agg(
        F.count(F.lit(1)).alias("applications"),
        F.percentile_approx("expected_salary", [0.25, 0.5, 0.75], 10000).alias("__p"))
    return out.select("role_level", "applications",
                      F.col("__p")[0].cast("decimal(12,2)").alias("p25_salary"),
                      F.col("__p")[1].cast("decimal(12,2)").alias("p50_salary"),
                      F.col("__p")[2].cast("decimal(12,2)").alias("p75_salary"))


def approx_distinct_candidates_by_month(stg_applications: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct candidates per applied month (1% relative error)."""
    return (stg_applications.groupBy(month_start("applied_date").alias("applied_month"))
            .agg(F.approx_count_distinct("candidate_id", 0.01).cast("double")
                 .alias("approx_candidates")))


def application_interview_summary(stg_applications: DataFrame, stg_interviews: DataFrame) -> DataFrame:
    """Per staged application: interview counts by outcome and first and last dates."""
    known = F.coalesce(F.col("outcome").isin(*OUTCOME_VALUES), F.lit(False))
    per_app = (stg_interviews.where(F.col("app_id").isNotNull()).groupBy("app_id")
               .agg(F.count(F.lit(1)).alias("interviews"),
                    F.count_if(F.col("outcome") == PASSED).cast("long").alias("passed"),
                    F.count_if(F.col("outcome") == REJECTED).cast("long").alias("rejected"),
                    F.count_if(F.col("outcome") == NO_SHOW).cast("long").alias("no_show"),
                    F.count_if(~known).cast("long").alias("other_outcome"),
                    F.min("interview_date").alias("first_interview_date"),
                    F.max("interview_date").alias("last_interview_date")))
    apps = stg_applications.select("app_id").where(F.col("app_id").isNotNull()).distinct()
    zero = F.lit(0).cast("long")
    return apps.join(per_app, "app_id", "left").select(
        "app_id",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ["interviews", "passed", "rejected", "no_show", "other_outcome"]],
        "first_interview_date", "last_interview_date")


def time_to_decision_by_source_role(mart: DataFrame) -> DataFrame:
    decided = mart.where(F.col("decision_date").isNotNull())
    return (decided.groupBy("source", "role_level")
            .agg(F.count(F.lit(1)).alias("decided"),
                 F.avg("time_to_decision_days").cast("double").alias("avg_days"),
                 F.min("time_to_decision_days").alias("min_days"),
                 F.max("time_to_decision_days").alias("max_days")))


def applications_by_month_role(stg_applications: DataFrame) -> DataFrame:
    return (stg_applications.groupBy(month_start("applied_date").alias("applied_month"), "role_level")
            .agg(F.count(F.lit(1)).alias("applications")))


def decisions_by_month(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    decided = with_hire_flag(mart, interviews).where(F.col("decision_date").isNotNull())
    return (decided.groupBy(month_start("decision_date").alias("decision_month"))
            .agg(F.count(F.lit(1)).alias("decided"),
                 F.count_if("is_hire").cast("long").alias("hires")))


def interview_outcomes_by_month(stg_interviews: DataFrame) -> DataFrame:
    return (stg_interviews.groupBy(month_start("interview_date").alias("interview_month"), "outcome")
            .agg(F.count(F.lit(1)).alias("interviews")))


def source_funnel(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    flagged = with_hire_flag(mart, interviews)
    return (flagged.groupBy("source")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("passed_interviews_count") >= 1).cast("long")
                 .alias("with_passed_interview"),
                 F.count_if(F.col("decision_date").isNotNull()).cast("long").alias("decided"),
                 F.count_if("is_hire").cast("long").alias("hires")))


def _per_application(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    """Mart rows collapsed to one per (candidate_id, app_id).

    Rows sharing an app_id are copies of one application, so its dates and
    hire flag are the same in each; collapsing first makes later counts
    distinct counts without a distinct aggregate.
    """
    flagged = with_hire_flag(mart, interviews)
    return (flagged.groupBy("candidate_id", "app_id")
            .agg(F.min("applied_date").alias("applied_date"),
                 F.max("decision_date").alias("decision_date"),
                 F.bool_or(F.col("decision_date").isNull()).alias("is_open"),
                 F.bool_or("is_hire").alias("is_hire")))


def candidate_history(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    per_app = _per_application(mart, interviews)
    return (per_app.groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if("is_open").cast("long").alias("open_applications"),
                 F.count_if("is_hire").cast("long").alias("hires"),
                 F.min("applied_date").alias("first_applied_date"),
                 F.max("applied_date").alias("last_applied_date")))


def repeat_hires(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    per_app = _per_application(mart, interviews).where("is_hire")
    return (per_app.groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("hired_applications"),
                 F.min("decision_date").alias("first_hire_date"),
                 F.max("decision_date").alias("last_hire_date"))
            .where(F.col("hired_applications") >= 2))


AGE_BUCKETS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180),
               ("181-365", 181, 365), ("366+", 366, None)]


def open_application_aging(stg_applications: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Open applications by days open on the as-of date, in fixed buckets."""
    as_of_c = as_of_column(as_of)
    open_apps = stg_applications.where(F.col("decision_date").isNull()
                                       & (F.col("applied_date") <= as_of_c))
    age = F.datediff(as_of_c, F.col("applied_date"))
    bucket = None
    for label, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return (open_apps.groupBy(bucket.alias("age_bucket"))
            .agg(F.count(F.lit(1)).alias("open_applications"),
                 F.min("applied_date").alias("oldest_applied_date")))


def interview_load_top_applications(stg_interviews: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` applications with the most staged interviews (ties by app_id).

    Planned as a per-partition top-k followed by a merge of the partial
    lists, so only ``top`` rows per task reach the final sort.
    """
    counts = (stg_interviews.where(F.col("app_id").isNotNull()).groupBy("app_id")
              .agg(F.count(F.lit(1)).alias("interviews")))
    order = [F.col("interviews").desc(), F.col("app_id").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.withColumn("load_rank", F.row_number().over(Window.orderBy(*order)))


def duplicate_interview_rate_by_month(raw_interviews: DataFrame) -> DataFrame:
    """Raw and staged interview rows per month, from one aggregate over the dedup key.

    Each (app_id, interview_date, outcome) group becomes one staged row, and
    the month is a function of the key, so both counts come from the same
    shuffle.
    """
    groups = (raw_interviews.groupBy("app_id", "interview_date", "outcome")
              .agg(F.count(F.lit(1)).alias("__n")))
    out = (groups.groupBy(month_start("interview_date").alias("interview_month"))
           .agg(F.sum("__n").cast("long").alias("raw_rows"),
                F.count(F.lit(1)).alias("staged_rows")))
    return (out.withColumn("removed_rows", F.col("raw_rows") - F.col("staged_rows"))
            .withColumn("removed_share", F.col("removed_rows") / F.col("raw_rows")))


def time_to_first_interview_by_source_role(mart: DataFrame, stg_interviews: DataFrame) -> DataFrame:
    """Days from applying to the first staged interview, per (source, role level).

    Over mart rows that have at least one interview (repeated rows count each
    time). Interviews recorded before the applied date give negative days.
    """
    first = (stg_interviews.where(F.col("app_id").isNotNull()).groupBy("app_id")
             .agg(F.min("interview_date").alias("__first")))
    days = (mart.join(first, "app_id")
            .withColumn("__d", F.datediff("__first", "applied_date")))
    return (days.groupBy("source", "role_level")
            .agg(F.count(F.lit(1)).alias("interviewed"),
                 F.avg("__d").cast("double").alias("avg_days"),
                 F.min("__d").alias("min_days"), F.max("__d").alias("max_days")))


def interview_outcome_shares_by_source(mart: DataFrame, stg_interviews: DataFrame) -> DataFrame:
    """Share of staged interviews passed, rejected and missed, per recruiting source.

    Each application counts once per source it is attributed to in the mart;
    outcomes are compared exactly, so variants fall in none of the three.
    """
    per_app = (stg_interviews.where(F.col("app_id").isNotNull()).groupBy("app_id")
               .agg(F.count(F.lit(1)).alias("__n"),
                    F.count_if(F.col("outcome") == PASSED).alias("__p"),
                    F.count_if(F.col("outcome") == REJECTED).alias("__r"),
                    F.count_if(F.col("outcome") == NO_SHOW).alias("__s")))
    apps = mart.select("app_id", "source").distinct()
    per_source = (apps.join(per_app, "app_id").groupBy("source")
                  .agg(F.sum("__n").cast("long").alias("interviews"),
                       F.sum("__p").alias("__p"), F.sum("__r").alias("__r"),
                       F.sum("__s").alias("__s")))
    return per_source.select(
        "source", "interviews",
        (F.col("__p") / F.col("interviews")).alias("passed_share"),
        (F.col("__r") / F.col("interviews")).alias("rejected_share"),
        (F.col("__s") / F.col("interviews")).alias("no_show_share"))


COHORT_WINDOWS = [30, 90, 180]


def cohort_hire_rates_by_source(mart: DataFrame, interviews: DataFrame) -> DataFrame:
    """Per source and applied-month cohort: applications and hires decided within N days.

    Over mart rows (repeated rows count each time). A hire counts for a
    window when its days to decision lie between 0 and N; decisions dated
    before applying count in none. ``hire_rate_90d`` is the 90-day hires
    over the cohort's applications.
    """
    flagged = with_hire_flag(mart, interviews)
    days = F.col("time_to_decision_days")
    within = {n: F.count_if(F.col("is_hire") & days.between(0, n)).cast("long").alias(f"hires_{n}d")
              for n in COHORT_WINDOWS}
    out = (flagged.groupBy("source", month_start("applied_date").alias("cohort_month"))
           .agg(F.count(F.lit(1)).alias("applications"), *within.values()))
    return out.withColumn("hire_rate_90d", F.col("hires_90d") / F.col("applications"))
