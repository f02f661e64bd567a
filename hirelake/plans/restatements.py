"""How published monthly hire figures were revised by changes that arrived later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import month_start
from hirelake.plans.changes import distinct_applications
from hirelake.plans.mart import rejected_app_ids


def hire_report_restatements(candidates: DataFrame, applications: DataFrame, interviews: DataFrame, changes: DataFrame) -> DataFrame:
    """(published_on, hire_month, hires, previous_hires) where a report differs from the one before.

    A report appears at midnight UTC on the first of each month and rests on the changes
    received until then. No report is computed as a whole: an application moves from
    one hire month to another only in a report that brings a new winning change for it,
    so the moves are summed up per report.
    """
    utc = F.to_utc_timestamp("ingested_at", F.current_timezone())
    changes = changes.withColumn("published_on", F.add_months(month_start(utc.cast("date")), 1))
    image = F.struct("changed_at", "change_id", "op", "candidate_id", "decision_date")
    received = changes.groupBy("app_id", "published_on").agg(F.max(image).alias("latest"))
    by_report = Window.partitionBy("app_id").orderBy("published_on")
    received = received.withColumn("latest", F.max("latest").over(by_report))
    landed = distinct_applications(applications).select(
        "app_id", F.lit(None).cast("date").alias("published_on"), "candidate_id", "decision_date")
    states = landed.unionByName(received.select(
        "app_id", "published_on", "latest.candidate_id", F.expr("if(latest.op = 'delete', null, latest.decision_date)").alias("decision_date")))
    known = candidates.select("candidate_id").where("candidate_id IS NOT NULL").distinct().withColumn("known", F.lit(True))
    rejected = rejected_app_ids(interviews).withColumn("rejected", F.lit(True))
    states = states.join(known, "candidate_id", "left").join(rejected, "app_id", "left")
    month = F.when(F.col("known") & F.col("rejected").isNull(), month_start("decision_date"))
    states = states.select("app_id", "published_on", month.alias("hire_month"))
    states = states.withColumn("before", F.lag("hire_month").over(by_report))
    moves = (states.select("published_on", "hire_month", F.lit(1).alias("move"))
             .unionByName(states.select("published_on", F.col("before").alias("hire_month"), F.lit(-1).alias("move"))))
    moved = moves.where("hire_month IS NOT NULL").groupBy("published_on", "hire_month").agg(F.sum("move").alias("revision"))
    total = F.sum("revision").over(Window.partitionBy("hire_month").orderBy("published_on"))
    return (moved.withColumn("hires", total).where("published_on IS NOT NULL AND revision != 0")
            .select("published_on", "hire_month", "hires", (F.col("hires") - F.col("revision")).alias("previous_hires")))
