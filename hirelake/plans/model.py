"""Hire outcome model: learn from decided applications, score open ones.

Features are what is known about an application while it is still open:
role level, recruiting source, expected salary and its interview record so
far (passes, no-shows, other outcomes). Rejections are left out on
purpose: a decided application is a hire exactly when it has no rejection,
so the rejection count, or the total number of interviews next to the other
counts, would restate the label. The model is a
Spark ML pipeline (one-hot encoding and logistic regression) trained and
applied on the cluster; no row passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.dedup import keep_first
from hirelake.plans.mart import with_hire_flag
from hirelake.plans.reports import application_interview_summary
from hirelake.session import checkpoint_root

CATEGORICAL = ["role_level", "source"]
NUMERIC = ["log_salary", "passed", "no_show", "other_outcome"]
SCORE_SCHEMA_COLUMNS = ["app_id", "candidate_id", "role_level", "source", "hire_probability",
                        "predicted_hire"]


def application_features(mart: DataFrame, stg_applications: DataFrame,
                         stg_interviews: DataFrame) -> DataFrame:
    """One row per application in the mart with its features, decision state and label."""
    flagged = with_hire_flag(mart, stg_interviews).select(
        "app_id", "candidate_id", "role_level", "source", "expected_salary", "decision_date",
        F.col("is_hire").cast("double").alias("label"))
    one = keep_first(flagged, ["app_id"], "candidate_id")
    summary = application_interview_summary(stg_applications, stg_interviews)
    return (one.join(summary, "app_id", "left")
            .withColumn("log_salary", F.log1p(F.greatest(F.col("expected_salary").cast("double"),
                                                         F.lit(0.0))))
            .fillna(0, subset=["passed", "no_show", "other_outcome"])
            .fillna("(none)", subset=CATEGORICAL))


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train(features: DataFrame) -> PipelineModel:
    """Fit on decided applications."""
    return build_pipeline().fit(features.where(F.col("decision_date").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "app_id", "candidate_id", "role_level", "source",
        vector_to_array("probability")[1].alias("hire_probability"),
        (F.col("prediction") == 1.0).alias("predicted_hire"))


def hire_outcome_model(mart: DataFrame, stg_applications: DataFrame,
                       stg_interviews: DataFrame) -> DataFrame:
    """Scores for open applications from a model trained on decided ones."""
    checkpoint_root(mart.sparkSession)
    # Stored, since each stage of the training and the scoring read them.
    features = application_features(mart, stg_applications, stg_interviews).checkpoint()
    model = train(features)
    return score(model, features.where(F.col("decision_date").isNull()))


def held_out_auc(features: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(AUC on held-out decided applications, share of hires among them).

    The split is by a hash of app_id, so it is the same on every run.
    """
    decided = features.where(F.col("decision_date").isNotNull())
    bucket = F.pmod(F.xxhash64("app_id", F.lit(seed)), F.lit(100))
    train_rows = decided.where(bucket >= int(test_share * 100))
    test_rows = decided.where(bucket < int(test_share * 100))
    model = build_pipeline().fit(train_rows)
    scored = model.transform(test_rows)
    auc = BinaryClassificationEvaluator(labelCol="label",
                                        rawPredictionCol="rawPrediction").evaluate(scored)
    rate = test_rows.agg(F.avg("label")).first()[0]
    return auc, rate
