"""Entry points that run the models on a folder of Parquet tables.

Artifacts are written to ``output``, which defaults to a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.marts.star import load_star_schema
from loanloom.models import drift, risk_factors, scoring, segments
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse


def measure_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact measure's univariate AUC for separating defaulted from repaid applications."""
    return risk_factors.measure_separation(load_star_schema(spark, data_dir))


def attribute_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of gender, education, family status and occupation for default."""
    return risk_factors.attribute_information(load_star_schema(spark, data_dir))


def default_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of default on all fact measures and return their odds ratios."""
    return risk_factors.odds_ratios(load_star_schema(spark, data_dir))


def default_scores(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Predict each application's probability of default with a model evaluated on held-out borrowers."""
    return scoring.train_and_score(
        load_star_schema(spark, data_dir), output or Warehouse.scratch(spark)
    )


def default_score_deciles(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Compare predicted and observed default rates for each score decile of the holdout set."""
    output = output or Warehouse.scratch(spark)
    default_scores(spark, data_dir, output)
    return scoring.compute_holdout_deciles(output[scoring.SCORES_TABLE])


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-attribute drift between applicants in the raw data and the stored borrowers."""
    folder = TableFolder(spark, data_dir)
    return drift.population_stability(raw=folder, stored=folder)


def borrower_segments(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Cluster applicants into four segments by income, exposure, overdue amount and loan history."""
    return segments.segment_borrowers(
        load_star_schema(spark, data_dir), output or Warehouse.scratch(spark)
    )
