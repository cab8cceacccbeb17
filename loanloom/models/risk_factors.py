"""Univariate and multivariate association of the fact table's measures and attributes with default.

For the measures, each labelled application is counted once, regardless of how many jobs its borrower has.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit
from pyspark.sql.types import DoubleType

from loanloom.marts.star import CREDIT_MEASURES, StarSchema
from loanloom.models import logistic
from loanloom.models.scaling import Scaling
from loanloom.operators.divergence import compute_divergence
from loanloom.operators.frames import create_literal_df
from loanloom.operators.separation import area_under_curve
from loanloom.schemas import MONEY_TOTAL, TEXT, struct
from loanloom.scratch import cached, checkpoint

MEASURES = (
    "income",
    "loan_amount",
    *CREDIT_MEASURES,
    "previous_loan_count",
    "total_previous_loan_amount",
)
ATTRIBUTES = ("gender", "education", "family_status", "occupation_type")


def measure_separation(star: StarSchema) -> DataFrame:
    """Compute each measure's ``auc``: the probability that a default has a higher value than a non-default.

    An AUC of 0.5 means no discriminatory power; the further from 0.5, the better the class separation.
    """
    measures_df = _get_labelled_applications(star).select(
        "target", *(col(name).cast(MONEY_TOTAL) for name in MEASURES)
    )
    unpivoted_df = measures_df.unpivot("target", MEASURES, "measure_name", "value")
    auc_df = area_under_curve(unpivoted_df, "measure_name", "value", "target")
    measure_names_df = create_literal_df(
        measures_df.sparkSession, zip(MEASURES), struct(measure_name=TEXT)
    )
    return measure_names_df.join(auc_df, "measure_name", "left").select(
        "measure_name",
        coalesce("positives", lit(0)).alias("defaults"),
        coalesce("negatives", lit(0)).alias("non_defaults"),
        "auc",
    )


def attribute_information(star: StarSchema) -> DataFrame:
    """Compute each categorical attribute's ``information_value`` for defaulted versus repaid fact rows.

    As a rule of thumb, an attribute below 0.02 is of no use to a scorecard and one above 0.3 is strong.
    """
    labelled_df = star.weighted_fact("target", *ATTRIBUTES).filter(
        col("target").isin(0, 1)
    )
    return compute_divergence(
        labelled_df, ATTRIBUTES, col("target") == 1, "information_value"
    )


def odds_ratios(star: StarSchema, penalty: float = 0.005) -> DataFrame:
    """Estimate each log-scaled measure's odds ratio for default per standard deviation, holding the others fixed.

    The logistic model minimizes the mean log loss plus ``penalty`` times the sum of squared coefficients.
    The ``intercept`` row gives the odds of an average application. Returns no rows unless both classes occur.
    """
    labelled_df = checkpoint(_get_labelled_applications(star))
    (default_rate,) = labelled_df.agg(avg("target")).first()
    rows = []
    if default_rate is not None and 0 < default_rate < 1:
        features = Scaling.fit(labelled_df, MEASURES).standardized()
        train_df = labelled_df.select(
            "target", *(features[i].alias(name) for i, name in enumerate(MEASURES))
        )
        with cached(train_df):
            weights = logistic.fit(train_df, default_rate, penalty)
        rows = zip(("intercept", *MEASURES), map(math.exp, weights), strict=True)
    return create_literal_df(
        labelled_df.sparkSession, rows, struct(term=TEXT, odds_ratio=DoubleType())
    )


def _get_labelled_applications(star: StarSchema) -> DataFrame:
    return star.applications("target", *MEASURES).filter(col("target").isin(0, 1))
