"""Churn classifier queries: scores for every modeling row and held-out evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import model
from churnkit.plans.cohort import modeling_dataset
from churnkit.plans.incremental import state_dir


def _materialized_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The modeling dataset written once, so training, splitting and scoring read the same rows."""
    path = f"{state_dir(spark, name, data_dir)}/modeling_dataset"
    modeling_dataset(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole modeling dataset and score every row with a churn probability."""
    dataset = _materialized_dataset(spark, data_dir, "churn_model_scores")
    return model.score(model.train(dataset), dataset)


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out area under the ROC curve of the churn classifier."""
    return model.evaluate(_materialized_dataset(spark, data_dir, "churn_model_evaluation"))

