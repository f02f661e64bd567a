"""The application change feed: merge, point-in-time snapshots, history, faults.

Each change carries the full row image after the change. Ordering is by
``changed_at``, ties broken by the greater ``change_id``; identical
re-deliveries count once; file order and ``ingested_at`` never decide.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import as_of_timestamp
from hirelake.operators.latest import apply_latest, latest_per_key
from hirelake.operators.ordered import with_next
from hirelake.plans.mart import MART_COLUMNS
from hirelake.schemas import APPLICATION_COLUMNS, CHANGE_IMAGE_COLUMNS

ORDER = ["changed_at", "change_id"]
LATE_AFTER = "INTERVAL 24 HOURS"


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (rows sharing a change_id are copies)."""
    return changes.dropDuplicates(["change_id"])


def distinct_applications(applications: DataFrame) -> DataFrame:
    """One row per app_id (rows sharing an app_id are copies)."""
    return applications.dropDuplicates(["app_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per app_id, with its op and image."""
    return latest_per_key(changes, "app_id", ORDER, ["op", *CHANGE_IMAGE_COLUMNS])


def before_and_after(applications: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The applications that the feed names, as they were landed and as the feed leaves them."""
    named = applications.join(changes.select("app_id").distinct(), "app_id", "left_semi").select(*APPLICATION_COLUMNS)
    return named, latest_changes(changes).where(F.col("op") != "delete").select(*APPLICATION_COLUMNS)


def merge_changes(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """Applications after the feed: the latest change per app wins; deletes remove it.

    Re-deliveries need no separate pass: a copy of the winning change is the
    same maximum.
    """
    latest = latest_changes(changes)
    return apply_latest(distinct_applications(applications), latest, "app_id",
                        F.col("op") == "delete", APPLICATION_COLUMNS)


def snapshot_as_of(applications: DataFrame, changes: DataFrame,
                   at: _dt.datetime | str | None = None) -> DataFrame:
    """The applications table as it stood at instant ``at`` (default: now)."""
    return merge_changes(applications, changes.where(F.col("changed_at") <= as_of_timestamp(at)))


def application_history(changes: DataFrame) -> DataFrame:
    """Versions of each application with validity intervals.

    A version is valid from its changed_at to the changed_at of the next
    change of the same application in (changed_at, change_id) order. The
    next change is found without a per-application window, so an
    application with a very long history is still split across tasks.
    """
    d = distinct_changes(changes)
    nxt = with_next(d, "app_id", ORDER, ["changed_at"])
    return nxt.select(
        "change_id", "app_id", "op", *CHANGE_IMAGE_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        (~F.col("has_next") & (F.col("op") != "delete")).alias("is_current"))


def change_feed_faults(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per (change_id, fault) for late, re-delivered, tied or unknown-target changes.

    One aggregate per change_id gives the distinct changes and their copy
    counts; ties come from a window per (app_id, changed_at), whose
    partitions hold only the changes of one instant; the known applications
    (landed or inserted by the feed) are joined once. Each change then
    yields its list of faults.
    """
    per_change = (changes.groupBy("change_id")
                  .agg(F.count(F.lit(1)).alias("__copies"),
                       *[F.min(c).alias(c) for c in ("app_id", "op", "changed_at", "ingested_at")]))
    known = (applications.select("app_id")
             .unionByName(changes.where(F.col("op") == "insert").select("app_id"))
             .where(F.col("app_id").isNotNull()).distinct()
             .withColumn("__known", F.lit(True)))
    same_instant = Window.partitionBy("app_id", "changed_at")
    flagged = (per_change.withColumn("__tied", F.count(F.lit(1)).over(same_instant) > 1)
               .join(known, "app_id", "left"))
    faults = F.array_compact(F.array(
        F.when(F.col("op").isin("update", "delete") & F.col("__known").isNull(),
               F.lit("unknown_app")),
        F.when(F.col("__tied"), F.lit("same_instant")),
        F.when(F.col("ingested_at") > F.col("changed_at") + F.expr(LATE_AFTER), F.lit("late")),
        F.when(F.col("__copies") > 1, F.lit("redelivered"))))
    return flagged.select("change_id", "app_id", F.explode(faults).alias("fault"))


def mart_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Applications whose sets of mart rows differ, and the columns whose sets of values differ.

    ``changed_columns`` is null for applications added or removed. Rows and
    values are compared by aggregates that keep two flags per value, so an
    application with very many rows is never gathered in one place.
    """
    sides = ("_before", "_after")
    either = [F.bool_or(s).alias(s) for s in sides]
    mark = lambda df, b: df.select(*MART_COLUMNS, F.lit(b).alias("_before"), F.lit(not b).alias("_after"))
    rows = mark(before, True).unionByName(mark(after, False)).groupBy(*MART_COLUMNS).agg(*either)
    rows = rows.repartition(*MART_COLUMNS)  # so that no task builds the marts and compares them, too
    apps = (rows.groupBy("app_id").agg(*either, F.bool_or(F.col("_before") != F.col("_after")).alias("_differs"))
            .where("_differs"))
    compared = MART_COLUMNS[1:]
    texts = F.array(*[F.col(c).cast("string") for c in compared])
    values = (rows.join(apps.where("_before AND _after").select("app_id"), "app_id", "left_semi")
              .select("app_id", *sides, F.posexplode(texts).alias("_column", "_value")))
    columns = (values.groupBy("app_id", "_column", "_value").agg(*either).where("_before != _after")
               .groupBy("app_id").agg(F.sort_array(F.collect_set("_column")).alias("_columns")))
    names = F.array(*[F.lit(c) for c in compared])
    changed = F.transform(F.coalesce("_columns", F.array().cast("array<int>")), lambda i: F.get(names, i))
    return apps.join(columns, "app_id", "left").select(
        "app_id",
        F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed").otherwise("changed").alias("change"),
        F.when(F.col("_before") & F.col("_after"), changed).alias("changed_columns"))


def reopened_applications(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """Applications a change reopened: an update that set a decided application's
    decision_date back to null.

    Versions are the landed row (first) and then each distinct change in
    (changed_at, change_id) order; a reopening is a version with a decision
    followed by an 'update' without one. One row per reopening: the app_id,
    the reopening change_id and instant, the decision it removed and the
    whole days from that decision to the reopening (UTC date).
    """
    landed = distinct_applications(applications).select(
        "app_id", F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), F.lit("landed").alias("op"), "decision_date")
    versions = landed.unionByName(
        distinct_changes(changes).select("app_id", "changed_at", "change_id", "op", "decision_date"))
    nxt = with_next(versions, "app_id", ORDER, ["change_id", "changed_at", "op", "decision_date"])
    reopened = nxt.where(F.col("decision_date").isNotNull() & F.col("has_next")
                         & (F.col("next_op") == "update") & F.col("next_decision_date").isNull())
    return reopened.select(
        "app_id", F.col("next_change_id").alias("change_id"),
        F.col("next_changed_at").alias("reopened_at"),
        F.col("decision_date").alias("removed_decision_date"),
        F.datediff(F.to_date(F.col("next_changed_at")), F.col("decision_date")).alias("days_decided"))
