"""The decision log of the offer tool: typed columns, and offers against the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.plans.mart import rejected_app_ids
from hirelake.schemas import ACCEPTED, DECLINED, OFFER

DATE_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_TEXT = r"\A[0-9]+(\.[0-9]+)?\z"


def _date(text: Column) -> Column:
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def _amount(text: Column) -> Column:
    """The number rounded half up to two decimals, or null if it isn't one or is too large.

    Leading zeros and digits after the third decimal don't matter to the result; without them
    the text fits a decimal unless its number is too large anyway.
    """
    short = F.regexp_replace(text, r"\A0+(?=[0-9])|(?<=\.[0-9]{3})[0-9]+\z", "")
    number = F.round(short.try_cast("decimal(38,3)"), 2)
    return F.when(text.rlike(AMOUNT_TEXT), number.try_cast("decimal(12,2)"))


def typed_decisions(decisions: DataFrame) -> DataFrame:
    """One row per decision_id with its date and salary typed, beside their texts.

    ``failed_columns`` names the columns whose text could not be typed.
    """
    failed = lambda name: F.when(F.col(f"{name}_text").isNotNull() & F.col(name).isNull(), name)
    return (decisions.dropDuplicates(["decision_id"])
            .withColumnsRenamed({"decided_on": "decided_on_text", "offered_salary": "offered_salary_text"})
            .withColumn("decided_on", _date(F.trim("decided_on_text")))
            .withColumn("offered_salary", _amount(F.trim("offered_salary_text")))
            .withColumn("failed_columns", F.array_compact(F.array(failed("decided_on"), failed("offered_salary")))))


def _sources(mart: DataFrame) -> DataFrame:
    """Each application once for every source it has in the mart."""
    return mart.select("app_id", "source").distinct()


def offer_acceptance_funnel(mart: DataFrame, decisions: DataFrame) -> DataFrame:
    """Offers made, accepted and declined per source; sources without offers have zeros.

    Offers are counted per application first, so an application with many of
    them, or in the mart several times, adds one row to the join.
    """
    answer = lambda a: F.count_if(F.col("response") == a)
    offers = (decisions.where((F.col("decision") == OFFER) & F.col("app_id").isNotNull())
              .dropDuplicates(["decision_id"]).groupBy("app_id")
              .agg(F.count(F.lit(1)).alias("offers"), answer(ACCEPTED).alias("accepted"),
                   answer(DECLINED).alias("declined")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return (_sources(mart).join(offers, "app_id", "left").groupBy("source")
            .agg(total("offers"), total("accepted"), total("declined")))


def hire_rule_audit(mart: DataFrame, interviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per source, the hires that the reports infer, the applications with an accepted offer, and those in both."""
    accepted = (decisions.where((F.col("decision") == OFFER) & (F.col("response") == ACCEPTED))
                .select("app_id").distinct().withColumn("_accepted", F.lit(True)))
    rejected = rejected_app_ids(interviews).withColumn("_rejected", F.lit(True))
    apps = (mart.groupBy("app_id", "source").agg(F.bool_or(F.col("decision_date").isNotNull()).alias("_decided"))
            .join(rejected, "app_id", "left").join(accepted, "app_id", "left"))
    hired, offered = F.col("_decided") & F.col("_rejected").isNull(), F.col("_accepted").isNotNull()
    return apps.groupBy("source").agg(
        F.count_if(hired).cast("long").alias("inferred_hires"),
        F.count_if(offered).cast("long").alias("accepted_offers"),
        F.count_if(hired & offered).cast("long").alias("agreed"))
