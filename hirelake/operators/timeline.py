"""Month spines, active-interval counts and gap-filled running totals.

All of these work on the first day of a month as a ``DateType`` value.
Counting the intervals active in each month is done with a sweep: every
interval adds +1 at its start month and -1 in the month after its end; a
running sum of the per-month deltas gives the active count. The work is one
aggregate over the input, linear in its size, instead of a range join that
pairs every month with every interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def months_between_inclusive(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo`` to ``hi``, both included; empty when lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi, _one_month())).otherwise(
        F.array().cast("array<date>"))


def month_spine(bounds: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """Explode each ``(lo, hi)`` row of ``bounds`` into one row per month.

    Other columns of ``bounds`` are kept. A null bound gives no rows.
    """
    keep = [c for c in bounds.columns if c not in (lo, hi)]
    return bounds.select(*keep, F.explode(months_between_inclusive(F.col(lo), F.col(hi))).alias(name))


def month_deltas(df: DataFrame, start: str, end: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per (groups, month): the sweep delta and which bounds fall in that month.

    Every row emits its start month (+1) and the month after its end (-1);
    rows with ``start > end`` emit both with weight 0, so they still count
    for the bounds but are never active. ``has_start`` marks months holding
    a start, ``has_end`` months following an end. One aggregate over the
    input gives everything the spine, the grid and the counts need.
    """
    groups = list(groups)
    s, e = F.col(start), F.col(end)
    weight = F.when(s <= e, 1).otherwise(0)
    events = df.select(
        *groups,
        F.explode(F.array(
            F.struct(s.alias("m"), weight.alias("d"), F.lit(True).alias("st")),
            F.struct(F.add_months(e, 1).alias("m"), (-weight).alias("d"), F.lit(False).alias("st")),
        )).alias("ev")).where(F.col("ev.m").isNotNull())
    return (events.groupBy(*groups, F.col("ev.m").alias("month"))
            .agg(F.sum("ev.d").cast("long").alias("delta"),
                 F.bool_or("ev.st").alias("has_start"),
                 F.bool_or(~F.col("ev.st")).alias("has_end")))


def fill_months(events: DataFrame, groups: Sequence[str], month: str, value: str,
                lo: Column, hi: Column, name: str, point_name: str,
                running_name: str) -> DataFrame:
    """Dense months from sparse per-(group, month) values, without a join.

    ``events`` holds one row per group and month with a value. ``lo`` and
    ``hi`` are expressions over all event rows (windows over the whole,
    small, input) giving the shared month range. Each event row expands to
    the months up to the next event of its group, carrying the running sum
    of ``value``; a group's first row also covers the months from ``lo`` up
    to it with zeros. The output has one row per group and month of
    ``[lo, hi]``: ``point_name`` is the value in its own month (0 elsewhere),
    ``running_name`` the running sum.
    """
    groups = list(groups)
    gw = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy(month)
    base = events.select(
        *groups, F.col(month).alias("__m"), F.col(value).cast("long").alias("__v"),
        F.sum(value).over(gw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("long").alias("__run"),
        F.lead(month).over(gw).alias("__next"),
        (F.row_number().over(gw) == 1).alias("__first"),
        lo.alias("__lo"), hi.alias("__hi"))
    zero = F.lit(0).cast("long")
    empty = F.array().cast("array<date>")
    lead_in = F.when(F.col("__first"), months_between_inclusive(
        F.col("__lo"), F.add_months(F.col("__m"), -1))).otherwise(empty)
    span = months_between_inclusive(
        F.col("__m"), F.coalesce(F.add_months(F.col("__next"), -1), F.col("__hi")))
    cells = F.concat(
        F.transform(lead_in, lambda m: F.struct(m.alias("m"), zero.alias("p"), zero.alias("r"))),
        F.transform(span, lambda m: F.struct(
            m.alias("m"), F.when(m == F.col("__m"), F.col("__v")).otherwise(zero).alias("p"),
            F.col("__run").alias("r"))))
    out = (base.select(*groups, F.explode(cells).alias("__x"), "__lo", "__hi")
           .where(F.col("__x.m").between(F.col("__lo"), F.col("__hi"))))
    return out.select(*groups, F.col("__x.m").alias(name), F.col("__x.p").alias(point_name),
                      F.col("__x.r").alias(running_name))


def active_by_month(df: DataFrame, start: str, end: str, name: str = "report_month",
                    count_name: str = "active_count",
                    groups: Sequence[str] = ()) -> DataFrame:
    """Count intervals ``start <= month <= end`` for every month of the spine.

    ``start`` and ``end`` are month starts. The spine runs from the earliest
    start to the later of the latest end and the latest start, and is shared
    by all groups; each group value present in ``df`` (null included) gets
    every month, zero-filled. The input is read once, by the delta
    aggregate; bounds, gap filling and running sums work on its result,
    whose size is the number of event months times the number of groups.
    """
    groups = list(groups)
    deltas = month_deltas(df, start, end, groups)
    everything = Window.partitionBy()
    starts = F.when(F.col("has_start"), F.col("month"))
    ends = F.when(F.col("has_end"), F.add_months(F.col("month"), -1))
    lo = F.min(starts).over(everything)
    hi = F.greatest(F.max(ends).over(everything), F.max(starts).over(everything))
    out = fill_months(deltas, groups, "month", "delta", lo, hi, name, "__delta", count_name)
    return out.select(*groups, name, count_name)
