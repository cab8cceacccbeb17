"""Default risk by income quartile.

Quartiles are equal in size, so rows with the same income may fall into different quartiles. Ties are
broken by application ID, and null incomes sort last.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit

from loanloom.functions.aggregates import COPIES_COLUMN, mean, rounded_mean
from loanloom.marts.star import FACT, StarSchema
from loanloom.operators.numbering import with_weighted_ntile, with_ntile
from loanloom.operators.ranking import ascending_nulls_last
from loanloom.reports.portfolio import default_rate_pct
from loanloom.schemas import MONEY_TOTAL
from loanloom.scratch import spool

# Dashboard labels for quartiles 1 to 4.
QUARTILE_LABELS = (
    "Q1 — Low Income",
    "Q2 — Mid-Low Income",
    "Q3 — Mid-High Income",
    "Q4 — High Income",
)

_QUARTILE_COL = "income_quartile"
_SORT_COLUMNS = ("income", "application_id")


def positions(star: StarSchema) -> DataFrame:
    """Return each fact row's exact position by income and its quartile, for drilling into the reports below."""
    fact_df = _materialize_if_unbuilt(star, star.fact(*_SORT_COLUMNS))
    ranked_df = with_ntile(
        fact_df,
        ascending_nulls_last(*_SORT_COLUMNS),
        4,
        position="income_position",
        tile=_QUARTILE_COL,
    )
    return ranked_df.select(
        "income_position", "application_id", "income", _QUARTILE_COL
    )


def quartile_risk(star: StarSchema) -> DataFrame:
    """Return unrounded default rate (as a fraction), exposure and loan history metrics per quartile."""
    metrics_df = _group_by_quartile(star).agg(
        F.sum(COPIES_COLUMN).alias("total_applications"),
        mean("target", COPIES_COLUMN).alias("default_rate"),
        mean("total_credit_amount", COPIES_COLUMN).alias("avg_credit_exposure"),
        mean("total_overdue_amount", COPIES_COLUMN).alias("avg_overdue_amount"),
        mean("previous_loan_count", COPIES_COLUMN).alias("avg_previous_loans"),
    )
    return _sort_quartiles(metrics_df)


def segments(star: StarSchema) -> DataFrame:
    """Return labeled quartile metrics for the dashboard, rounded to two decimals with the rate in percent."""
    metrics_df = _group_by_quartile(star).agg(
        F.sum(COPIES_COLUMN).alias("total_applications"),
        default_rate_pct(),
        rounded_mean("total_credit_amount", COPIES_COLUMN, MONEY_TOTAL).alias(
            "avg_credit_exposure"
        ),
        rounded_mean("total_overdue_amount", COPIES_COLUMN, MONEY_TOTAL).alias(
            "avg_overdue_amount"
        ),
        rounded_mean("previous_loan_count", COPIES_COLUMN).alias("avg_previous_loans"),
    )
    label = element_at(lit(list(QUARTILE_LABELS)), col(_QUARTILE_COL))
    return _sort_quartiles(metrics_df).withColumn(_QUARTILE_COL, label)


def _group_by_quartile(star: StarSchema) -> GroupedData:
    measure_cols = (
        "target",
        "total_credit_amount",
        "total_overdue_amount",
        "previous_loan_count",
    )
    # Each row is compared with several boundaries, which is much cheaper with integer cents than decimals.
    income_cents = (col("income") * 100).cast("long")
    fact_df = spool(
        star.weighted_fact(*_SORT_COLUMNS, *measure_cols).withColumn(
            "income", income_cents
        )
    )
    return with_weighted_ntile(fact_df, _SORT_COLUMNS, 4, _QUARTILE_COL).groupBy(
        _QUARTILE_COL
    )


def _materialize_if_unbuilt(star: StarSchema, fact_df: DataFrame) -> DataFrame:
    """Materialize ``fact_df`` unless the fact table is already built.

    Range partitioning reads its input twice, which would otherwise recompute the fact table's joins.
    """
    return fact_df if FACT in star.built else spool(fact_df)


def _sort_quartiles(quartiles_df: DataFrame) -> DataFrame:
    """Sort by quartile in a single partition, since four rows don't need a distributed sort."""
    return quartiles_df.coalesce(1).sortWithinPartitions(_QUARTILE_COL)
