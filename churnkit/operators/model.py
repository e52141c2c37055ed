"""A churn classifier on the modeling dataset, trained and scored with Spark ML.

Logistic regression over the ten usage features and one-hot account
attributes. Training is distributed (each iteration aggregates gradients over
all partitions), and scoring is a row-wise transform. ``onboarding_type`` is
left out by default: its ``Churned`` status restates the label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.cohort import COHORT_FEATURES

CATEGORICAL = ["segment", "market"]
NEVER_ACTIVE_RECENCY = 999


def _prepared(dataset: DataFrame, categorical: list[str]) -> DataFrame:
    cols = {f: F.col(f).cast("double") for f in COHORT_FEATURES}
    cols["days_since_last_use"] = F.coalesce(F.col("days_since_last_use"), F.lit(NEVER_ACTIVE_RECENCY)).cast("double")
    cols["never_active"] = F.col("last_active_dt").isNull().cast("double")
    cols["label"] = F.col("churned").cast("double")
    for c in categorical:
        cols[c] = F.coalesce(F.col(c), F.lit("UNK")) if c in dataset.columns else F.lit("UNK")
    return dataset.withColumns(cols)


def churn_pipeline(categorical: list[str] | None = None, reg: float = 0.01, iterations: int = 50) -> Pipeline:
    categorical = CATEGORICAL if categorical is None else categorical
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    numeric = COHORT_FEATURES + ["never_active"]
    imputer = Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in numeric] + [f"{c}_vec" for c in categorical], outputCol="features"
    )
    lr = LogisticRegression(maxIter=iterations, regParam=reg, standardization=True)
    stages = [*indexers, encoder, imputer, assembler, lr] if categorical else [imputer, assembler, lr]
    return Pipeline(stages=stages)


def train(dataset: DataFrame, categorical: list[str] | None = None) -> PipelineModel:
    categorical = CATEGORICAL if categorical is None else categorical
    return churn_pipeline(categorical).fit(_prepared(dataset, categorical))


def score(model: PipelineModel, dataset: DataFrame, categorical: list[str] | None = None) -> DataFrame:
    """Every dataset row with its churn probability from ``model``."""
    categorical = CATEGORICAL if categorical is None else categorical
    scored = model.transform(_prepared(dataset, categorical))
    return scored.select(
        "account_id",
        "churn_dt",
        F.col("churned").cast("int").alias("churned"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def split_by_account(dataset: DataFrame, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Training and test rows without repeats; all rows of an account are on one side."""
    rows = dataset.distinct().withColumn("_part", F.pmod(F.xxhash64("account_id"), F.lit(10_000)))
    held = F.col("_part") < int(test_fraction * 10_000)
    return rows.where(~held).drop("_part"), rows.where(held).drop("_part")


def evaluate(dataset: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Area under the ROC curve on held-out accounts, with the split sizes."""
    train_rows, test_rows = split_by_account(dataset, test_fraction)
    model = train(train_rows)
    scored = model.transform(_prepared(test_rows, CATEGORICAL))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    spark = dataset.sparkSession
    return spark.createDataFrame(
        [(float(auc), int(train_rows.count()), int(test_rows.count()))],
        "auc double, train_rows bigint, test_rows bigint",
    )
