"""How applications move through the process: their timelines, and how long they stay undecided."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_column
from hirelake.operators.ordered import with_next
from hirelake.plans.changes import distinct_applications


def application_timeline(applications: DataFrame, interviews: DataFrame) -> DataFrame:
    """Every event of every application with the one after it: applied, each staged interview, decided.

    On one day, applying comes first, then interviews by id, then the decision.
    The next event is found without a window per application, so an application
    with very many interviews is split across tasks.
    """
    apps = distinct_applications(applications)
    event = lambda rows, date, place, step, number=F.lit(0).cast("long"): rows.select(
        "app_id", F.col(date).alias("event_date"), F.lit(place).alias("place"), number.alias("interview_id"), step.alias("step"))
    held = interviews.join(apps.select("app_id"), "app_id", "left_semi")
    events = (event(apps, "applied_date", 0, F.lit("Applied"))
              .unionByName(event(held, "interview_date", 1, F.concat_ws(" ", F.lit("Interview"), "outcome"), F.col("interview_id")))
              .unionByName(event(apps, "decision_date", 2, F.lit("Decided"))))
    events = events.where("app_id IS NOT NULL AND event_date IS NOT NULL")
    return with_next(events, "app_id", ["event_date", "place", "interview_id"], ["step", "event_date"])


def process_transitions(timeline: DataFrame) -> DataFrame:
    """How often each step follows another, in how many applications, and after how many days on average."""
    days = F.datediff("next_event_date", "event_date")
    per_app = timeline.groupBy(F.col("step").alias("from_step"), F.col("next_step").alias("to_step"), "app_id").agg(
        F.count("*").alias("n"), F.sum(days).alias("days"))
    return per_app.groupBy("from_step", "to_step").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("applications"), (F.sum("days") / F.sum("n")).alias("avg_days"))


def undecided_share_by_age(mart: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """The Kaplan-Meier estimate of applications still undecided so many days after applying, per source.

    Open applications count as at risk up to the age they have on the as-of date. The
    mart is aggregated per source and age first, so the windows hold one row per day of age.
    """
    today = as_of_column(as_of)
    decided = F.coalesce(F.col("decision_date") <= today, F.lit(False))
    rows = mart.select("source", decided.alias("is_decided"),
                       F.when(decided, F.col("time_to_decision_days")).otherwise(F.datediff(today, "applied_date")).alias("days"))
    ages = rows.where("days >= 0").groupBy("source", "days").agg(
        F.count("*").alias("rows"), F.count_if("is_decided").alias("decided"))
    older = Window.partitionBy("source").orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to = Window.partitionBy("source").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ages = ages.withColumn("at_risk", F.sum("rows").over(older)).where("decided > 0")
    share = F.product((F.col("at_risk") - F.col("decided")) / F.col("at_risk")).over(up_to)
    return ages.select("source", "days", "at_risk", "decided", share.alias("undecided_share"))
