"""Metrics for the dashboard's saved cohort filters, computed in a single pass over the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    grouping,
    lit,
    nullif,
    sequence,
    when,
)

from loanloom.functions.aggregates import (
    COPIES_COLUMN,
    count_where,
    sum_money,
    coalesce_zero,
    rounded_ratio,
)
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import StarSchema
from loanloom.operators.frames import sum_by_key
from loanloom.operators.ranking import top_k_per_group
from loanloom.reports.cohort import ALL, INCOME_STEP
from loanloom.reports.payments import leaderboard_order, compute_mean_lateness
from loanloom.schemas import MONEY_TOTAL

# Borrowers with the same values in these columns belong to the same cohorts.
_PROFILE_COLUMNS = ("gender", "education", "income")


def compute_kpis(star: StarSchema, cohort_filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each ``cohort_id`` in ``cohort_filters``, including empty cohorts."""
    weight = col(COPIES_COLUMN)
    agg_exprs = {
        "applications": F.sum(weight),
        "defaults": count_where(col("target") == 1, weight),
        "total_target": F.sum(col("target") * weight),
        "known_targets": count_where(col("target").isNotNull(), weight),
        "total_income": col("income") * F.sum(weight),
        "total_amount": F.sum(col("loan_amount") * weight),
        "known_amounts": count_where(col("loan_amount").isNotNull(), weight),
    }
    fact = star.weighted_fact(*_PROFILE_COLUMNS, "target", "loan_amount")
    profile_totals = fact.groupBy(*_PROFILE_COLUMNS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    cohort_totals = sum_by_key(
        _join_to_cohorts(profile_totals, cohort_filters).select(
            "cohort_id", *agg_exprs
        ),
        "cohort_id",
    )
    return cohort_filters.join(cohort_totals, "cohort_id", "left").select(
        "cohort_id",
        coalesce_zero("applications").alias("total_applications"),
        rounded_ratio(col("total_target") * 100, "known_targets").alias(
            "default_rate_pct"
        ),
        rounded_ratio("total_income", "applications").alias("avg_income"),
        rounded_ratio("total_amount", "known_amounts").alias("avg_loan_amount"),
        coalesce_zero("defaults").alias("total_defaults"),
    )


def build_leaderboards(
    star: StarSchema, cohort_filters: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` applicants by mean lateness for each ``cohort_id`` in ``cohort_filters``.

    An applicant outside the top ``k`` of their (gender, education, income) group cannot be in any
    cohort's top ``k``, so those rows are pruned before the join to cohorts.
    """
    applicant_means = star.applicants(*_PROFILE_COLUMNS).join(
        compute_mean_lateness(star), BORROWER_KEY
    )
    candidates = _join_to_cohorts(
        top_k_per_group(applicant_means, _PROFILE_COLUMNS, leaderboard_order(), k),
        cohort_filters,
    )
    ranked = top_k_per_group(candidates, ["cohort_id"], leaderboard_order(), k, "place")
    return ranked.select("cohort_id", "place", BORROWER_KEY, "avg_days_late")


def cube(star: StarSchema) -> DataFrame:
    """Build a cube of additive measures that serves any dashboard filter without scanning the fact table.

    Each cell covers either the open income interval between two slider steps or exactly one step, so an
    inclusive range maps to whole cells. Cells are grouped by gender and education, with rollups over
    either or both.
    """
    scaled_income = col("income") / INCOME_STEP
    fact = star.weighted_fact(*_PROFILE_COLUMNS, "target", "loan_amount").filter(
        col("income").isNotNull()
    )
    income_bin_cols = ["income_low", "income_high"]
    count_cols = ("applications", "known_targets", "defaults")
    base_cells = fact.groupBy(
        "gender",
        "education",
        (floor(scaled_income).cast("long") * INCOME_STEP).alias("income_low"),
        (ceil(scaled_income).cast("long") * INCOME_STEP).alias("income_high"),
    ).agg(
        F.sum(COPIES_COLUMN).alias("applications"),
        count_where(col("target").isNotNull(), COPIES_COLUMN).alias("known_targets"),
        count_where(col("target") == 1, COPIES_COLUMN).alias("defaults"),
        F.sum(col("loan_amount") * col(COPIES_COLUMN)).alias("total_loan_amount"),
    )
    dimension_sets = (["gender", "education"], ["gender"], ["education"], [])
    return (
        base_cells.groupingSets(
            [[*dimensions, *income_bin_cols] for dimensions in dimension_sets],
            "gender",
            "education",
            *income_bin_cols,
        )
        .agg(
            (grouping("gender") == 1).alias("all_genders"),
            (grouping("education") == 1).alias("all_educations"),
            *(F.sum(name).alias(name) for name in count_cols),
            sum_money("total_loan_amount").alias("total_loan_amount"),
        )
        .select(
            "all_genders",
            "gender",
            "all_educations",
            "education",
            *income_bin_cols,
            *count_cols,
            "total_loan_amount",
        )
    )


def look_up(cells: DataFrame, cohort_filters: DataFrame) -> DataFrame:
    """Compute the totals for each ``cohort_id`` in ``cohort_filters`` using only the cube's ``cells``.

    Metrics are null for filters whose income bounds don't align with slider steps, as they would split cells.
    """
    for dimension, rollup_flag in (
        ("gender", "all_genders"),
        ("education", "all_educations"),
    ):
        cells = cells.withColumn(
            dimension,
            when(col(rollup_flag), ALL).otherwise(nullif(dimension, lit(ALL))),
        )
    matched_cells = (
        cells.withColumn("step", _income_step("income_high"))
        .join(_explode_income_steps(cohort_filters), ["gender", "education", "step"])
        .filter(col("income_low") >= col("income_min"))
        .select(
            "cohort_id",
            "applications",
            "known_targets",
            "defaults",
            "total_loan_amount",
        )
    )
    metrics = {
        "total_applications": coalesce_zero("applications"),
        "total_defaults": coalesce_zero("defaults"),
        "default_rate_pct": rounded_ratio(col("defaults") * 100, "known_targets"),
        "total_loan_amount": coalesce_zero("total_loan_amount").cast(MONEY_TOTAL),
    }
    is_step_aligned = (col("income_min") % INCOME_STEP == 0) & (
        col("income_max") % INCOME_STEP == 0
    )
    return cohort_filters.join(
        sum_by_key(matched_cells, "cohort_id"), "cohort_id", "left"
    ).select(
        "cohort_id",
        *(
            when(is_step_aligned, metric).alias(name)
            for name, metric in metrics.items()
        ),
    )


def _join_to_cohorts(df: DataFrame, cohort_filters: DataFrame) -> DataFrame:
    """Join each row to every cohort it matches, adding the ``cohort_id``.

    Wildcard and range predicates would require a nested loop join. To use an equi-join instead, each row
    is replicated under ``All`` and each filter is exploded into the income steps it covers.
    """
    df = df.withColumn("step", _income_step("income"))
    for dimension in ("gender", "education"):
        df = df.withColumn(
            dimension, explode(array_distinct(array(dimension, lit(ALL))))
        )
    matched = df.join(
        _explode_income_steps(cohort_filters), ["gender", "education", "step"]
    )
    return matched.filter(col("income").between(col("income_min"), col("income_max")))


def _explode_income_steps(cohort_filters: DataFrame) -> DataFrame:
    """Explode each filter into one row per income ``step`` in its range."""
    steps = sequence(_income_step("income_min"), _income_step("income_max"))
    return cohort_filters.filter(col("income_min") <= col("income_max")).withColumn(
        "step", explode(steps)
    )


def _income_step(income_col: str) -> Column:
    return floor(col(income_col) / INCOME_STEP).cast("long")
