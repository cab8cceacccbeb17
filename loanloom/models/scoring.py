"""Training, scoring and evaluation of the probability-of-default model."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from loanloom.functions.aggregates import mean
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import (
    APPLICATION_COLUMNS,
    BORROWER_COLUMNS,
    DIM_EMPLOYMENT,
    MEASURES,
    StarSchema,
)
from loanloom.models.scaling import log_scale
from loanloom.operators.frames import create_literal_df
from loanloom.operators.joins import lookup_join
from loanloom.operators.numbering import with_ntile
from loanloom.operators.ranking import ascending_nulls_last, first_per_key
from loanloom.operators.separation import area_under_curve
from loanloom.scratch import spool
from loanloom.sources.warehouse import Warehouse

SCORES_TABLE = "default_scores"
QUALITY_TABLE = "default_score_quality"

# One borrower in this many is held out of training, with all of their applications.
HOLDOUT_MODULUS = 5

# A larger ``years_employed`` is not a number of years, but a day count or the "no job" sentinel value.
MAX_YEARS_EMPLOYED = 70

_CATEGORICAL_COLUMNS = ("education", "family_status", "occupation_type")
_PASSTHROUGH_COLUMNS = ("application_id", BORROWER_KEY, "data_split", "target")


def build_model_inputs(star: StarSchema) -> DataFrame:
    """Build one row per application with its ``data_split``, categorical features and non-null numeric features.

    The job with the shortest tenure is used for each borrower, since that is their current job.
    """
    applications_df = star.applications(
        *APPLICATION_COLUMNS, *BORROWER_COLUMNS, *MEASURES
    )
    current_jobs_df = first_per_key(
        star[DIM_EMPLOYMENT], [BORROWER_KEY], ascending_nulls_last("years_employed")
    )
    data_split = (
        when(~coalesce(col("target").isin(0, 1), lit(False)), "unlabeled")
        .when(col(BORROWER_KEY) % HOLDOUT_MODULUS == 0, "holdout")
        .otherwise("train")
    )
    numeric_features = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in _build_numeric_features().items()
    )
    return (
        lookup_join(
            applications_df,
            BORROWER_KEY,
            current_jobs_df,
            keys_from=star.staged("loan_applications"),
        )
        .withColumn("data_split", data_split)
        .select(*_PASSTHROUGH_COLUMNS, *_CATEGORICAL_COLUMNS, *numeric_features)
    )


def train(features_df: DataFrame, penalty: float = 0.003) -> PipelineModel:
    """Fit a ridge logistic regression on the ``train`` split.

    Categorical features are hashed, so there is no vocabulary to collect and unseen categories don't fail.
    One blank row per class is added as a prior, which keeps the model defined when a class is missing.
    """
    numeric_cols = list(_build_numeric_features())
    train_df = features_df.filter(col("data_split") == "train").select(
        "target", *numeric_cols, *_CATEGORICAL_COLUMNS
    )
    blank_features = [0.0] * len(numeric_cols) + [None] * len(_CATEGORICAL_COLUMNS)
    prior_df = create_literal_df(
        features_df.sparkSession,
        [(0, *blank_features), (1, *blank_features)],
        train_df.schema,
    )
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_COLUMNS), outputCol="labels", numFeatures=1024
        ),
        VectorAssembler(inputCols=[*numeric_cols, "labels"], outputCol="features"),
        LogisticRegression(labelCol="target", regParam=2 * penalty, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(train_df.unionByName(prior_df))


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return each application's ids, split and target with its predicted ``default_probability``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features_df).select(
        *_PASSTHROUGH_COLUMNS, probability.alias("default_probability")
    )


def evaluate_holdout(scores_df: DataFrame) -> DataFrame:
    """Compute the holdout set's ``auc`` and calibration (mean predicted probability versus default rate)."""
    holdout_df = scores_df.filter(col("data_split") == "holdout")
    calibration_df = holdout_df.agg(
        lit("holdout").alias("data_split"),
        count("*").alias("applications"),
        mean("target").alias("default_rate"),
        avg("default_probability").alias("mean_probability"),
    )
    auc_df = area_under_curve(holdout_df, "data_split", "default_probability", "target")
    return calibration_df.join(auc_df.select("data_split", "auc"), "data_split", "left")


def compute_holdout_deciles(scores_df: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates per holdout score decile, lowest risk first.

    This table is used to choose the cut-off for approving applications.
    """
    holdout_df = scores_df.filter(col("data_split") == "holdout")
    sort_order = ascending_nulls_last("default_probability", "application_id")
    return (
        with_ntile(holdout_df, sort_order, 10, position="position", tile="decile")
        .groupBy("decile")
        .agg(
            count("*").alias("applications"),
            F.max("default_probability").alias("max_probability"),
            avg("default_probability").alias("mean_probability"),
            mean("target").alias("default_rate"),
        )
        .orderBy("decile")
    )


def train_and_score(star: StarSchema, output: Warehouse) -> DataFrame:
    """Train a model, save it in ``output``, and score all applications with the saved model.

    Publishes the scores and the holdout metrics, which include the path of the evaluated ``model``.
    """
    features_df = spool(build_model_inputs(star))
    model_path = f"{output.location}/default_models/{uuid.uuid4().hex}"
    train(features_df).save(model_path)
    scores_df = output.publish(
        SCORES_TABLE, score(PipelineModel.load(model_path), features_df)
    )
    output.publish(
        QUALITY_TABLE, evaluate_holdout(scores_df).withColumn("model", lit(model_path))
    )
    return scores_df.drop("target")


def _build_numeric_features() -> dict[str, Column]:
    income = col("income")
    years = col("years_employed")
    return {
        **{f"log_{name}": log_scale(name) for name in ("loan_amount", *MEASURES)},
        # Most incomes lie in a narrow range; using units of 10,000 keeps missing incomes (imputed as 0) near it.
        "log_income": log_scale(income / 10_000),
        "no_income": coalesce(income <= 0, lit(True)),
        "log_loan_to_income": log_scale(try_divide("loan_amount", income)),
        "has_overdue": col("total_overdue_amount") > 0,
        "years_in_job": when(years <= MAX_YEARS_EMPLOYED, years),
        "no_job": years > MAX_YEARS_EMPLOYED,
        "unknown_years": coalesce(years == 0, lit(True)),
    }
