"""Payment lateness reports by borrower.

The payments table is by far the largest and can be heavily skewed by loan or borrower, so these reports
avoid window functions over a borrower's full payment history. They use top-k filters for the most delayed
payments and partial aggregation for the means, both of which reduce the data before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    when,
)

from loanloom.functions.aggregates import (
    COPIES_COLUMN,
    percentage,
    ratio,
    rounded_ratio,
)
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY, payment_profile
from loanloom.marts.star import StarSchema
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.frames import sum_by_key, union_all
from loanloom.operators.histogram import histogram
from loanloom.operators.joins import lookup_join
from loanloom.operators.ranking import ascending_nulls_last, top_k, top_k_per_group
from loanloom.operators.sampling import DEFAULT_SEED, sample_n
from loanloom.reports.cohort import DEFAULT_COHORT, Cohort
from loanloom.scratch import spool

PAYMENT_COLUMNS = (LOAN_KEY, "installment_amount", "payment_amount", "days_late")
LATENESS_RANK_COL = "lateness_rank"

# Band name -> inclusive upper bound in days late.
LATENESS_BANDS = {"never_late": 0, "1_to_30": 30, "31_to_90": 90}


def lateness_order() -> list[Column]:
    """Return the sort order: ``days_late`` descending, nulls first, with the other columns as tie-breakers."""
    return [
        desc_nulls_first("days_late"),
        *ascending_nulls_last(LOAN_KEY, "installment_amount", "payment_amount"),
    ]


def get_most_delayed_payments(
    payments: DataFrame, loans: DataFrame, k: int
) -> DataFrame:
    """Return each borrower's ``k`` most delayed payments with their ``lateness_rank``."""
    return _top_delays_per_borrower(_top_delays_per_loan(payments, loans, k), k)


def compute_lateness_totals(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Sum (``total_days``) and count (``known_days``) non-null ``days_late`` for each borrower with payments."""
    return sum_by_key(_sum_lateness_by_loan(payments, loans), BORROWER_KEY)


def borrower_mean_lateness() -> Column:
    """Return the unrounded mean lateness expression for the output of ``compute_lateness_totals``."""
    return ratio("total_days", "known_days").alias("avg_days_late_per_borrower")


def behavior(star: StarSchema, k: int = 5) -> DataFrame:
    """Return each borrower's ``k`` most delayed payments with their mean lateness over all payments."""
    payments, loans = _get_payments_and_loans(star)
    return compute_behavior_from_parts([payments], loans, k)


def compute_behavior_from_parts(
    payment_parts: Sequence[DataFrame], loans: DataFrame, k: int = 5
) -> DataFrame:
    """Compute ``behavior`` over several payment DataFrames. Parts bucketed like ``loans`` avoid a shuffle."""
    top_delays = union_all(
        _top_delays_per_loan(part, loans, k) for part in payment_parts
    )
    totals = union_all(_sum_lateness_by_loan(part, loans) for part in payment_parts)
    joined = _top_delays_per_borrower(top_delays, k).join(
        sum_by_key(totals, BORROWER_KEY), BORROWER_KEY
    )
    return joined.select(
        BORROWER_KEY, *PAYMENT_COLUMNS, borrower_mean_lateness(), LATENESS_RANK_COL
    ).orderBy(BORROWER_KEY, LATENESS_RANK_COL)


def compare_to_borrower_mean(star: StarSchema) -> DataFrame:
    """Return every payment with its borrower's mean lateness, to help identify outliers."""
    payments, loans = _get_payments_and_loans(star)
    borrower_means = compute_lateness_totals(payments, loans).select(
        BORROWER_KEY, borrower_mean_lateness()
    )
    # Join the means to the loans first, so the payments go through one join instead of two.
    loans_with_means = lookup_join(
        loans.select(LOAN_KEY, BORROWER_KEY), BORROWER_KEY, borrower_means, how="inner"
    )
    joined = lookup_join(payments, LOAN_KEY, loans_with_means, how="inner")
    return joined.select(
        "installment_id", BORROWER_KEY, *PAYMENT_COLUMNS, "avg_days_late_per_borrower"
    )


def compute_mean_lateness(
    star: StarSchema, loans: DataFrame | None = None
) -> DataFrame:
    """Compute ``avg_days_late`` to two decimals per borrower with payments on ``loans`` (default: all loans)."""
    payments, all_loans = _get_payments_and_loans(star)
    totals = compute_lateness_totals(payments, all_loans if loans is None else loans)
    return totals.select(
        BORROWER_KEY, rounded_ratio("total_days", "known_days").alias("avg_days_late")
    )


def get_cohort_most_delayed_payments(
    star: StarSchema, cohort: Cohort = DEFAULT_COHORT, k: int = 3
) -> DataFrame:
    """Return the ``k`` most delayed payments for each borrower in the cohort.

    The dashboard counts a payment once per fact row of its borrower, so with two applications the most
    delayed payment takes ranks 1 and 2. These ranks are derived arithmetically to avoid a join fan-out.
    """
    fact = star.weighted_fact(BORROWER_KEY, *cohort.columns)
    cohort_borrowers = collapse_duplicates(
        fact.filter(cohort.matches()).select(BORROWER_KEY, COPIES_COLUMN)
    )
    first_rank = (col(LATENESS_RANK_COL) - 1) * col(COPIES_COLUMN) + 1
    last_rank = least(col(LATENESS_RANK_COL) * col(COPIES_COLUMN), lit(k))
    return (
        get_most_delayed_payments(*_get_payments_and_loans(star), k)
        .join(cohort_borrowers, BORROWER_KEY)
        .filter(first_rank <= k)
        .withColumn(
            LATENESS_RANK_COL,
            explode(sequence(first_rank.cast("int"), last_rank.cast("int"))),
        )
        .drop(COPIES_COLUMN)
    )


def cohort_behavior(
    star: StarSchema, cohort: Cohort = DEFAULT_COHORT, limit: int = 500
) -> DataFrame:
    """Return the cohort's ``limit`` most delayed payments, at most three per borrower, with the borrower's mean."""
    sort_order = [desc_nulls_first("days_late"), BORROWER_KEY, LATENESS_RANK_COL]
    top_delays = spool(
        get_cohort_most_delayed_payments(star, cohort).orderBy(*sort_order).limit(limit)
    )
    # Compute means only for the selected borrowers to avoid a second shuffle of the full payment history.
    loans = star.staged("previous_loans").select(LOAN_KEY, BORROWER_KEY)
    borrower_loans = spool(
        lookup_join(
            loans, BORROWER_KEY, top_delays.select(BORROWER_KEY), how="left_semi"
        )
    )
    joined = top_delays.join(compute_mean_lateness(star, borrower_loans), BORROWER_KEY)
    return (
        joined.select(
            BORROWER_KEY, *PAYMENT_COLUMNS, "avg_days_late", LATENESS_RANK_COL
        )
        .orderBy(*sort_order)
        .limit(limit)
    )


def compute_days_late_histogram(payments: DataFrame, bins: int = 50) -> DataFrame:
    """Count ``payments`` per ``days_late`` bin, excluding nulls."""
    return histogram(payments, "days_late", bins, count="payments")


def due_vs_paid_sample(
    ranked_payments: DataFrame, n: int = 300, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample ``n`` ranked payments for a scatter plot of amount due against amount paid."""
    points = ranked_payments.select(
        BORROWER_KEY,
        LATENESS_RANK_COL,
        "installment_amount",
        "payment_amount",
        "days_late",
    )
    return sample_n(points, [BORROWER_KEY, LATENESS_RANK_COL], n, seed)


def leaderboard_order() -> list[Column]:
    return [desc_nulls_last("avg_days_late"), asc(BORROWER_KEY)]


def leaderboard(borrower_means: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` borrowers by ``avg_days_late``.

    Expects one row per borrower. IDs are cast to strings for use as chart labels.
    """
    top_borrowers = top_k(borrower_means, leaderboard_order(), k, "place")
    return top_borrowers.select(
        "place", col(BORROWER_KEY).cast("string"), "avg_days_late"
    )


def cohort_leaderboard(
    star: StarSchema, cohort: Cohort = DEFAULT_COHORT, k: int = 20
) -> DataFrame:
    """Return the ``k`` applicants with the highest mean lateness across the whole cohort."""
    cohort_applicants = star.applicants(*cohort.columns).filter(cohort.matches())
    return leaderboard(
        compute_mean_lateness(star).join(cohort_applicants, BORROWER_KEY, "left_semi"),
        k,
    )


def default_rate_by_lateness(star: StarSchema) -> DataFrame:
    """Compute the application default rate per band of the borrower's maximum days late."""
    max_lateness = payment_profile(*_get_payments_and_loans(star)).select(
        BORROWER_KEY, "max_days_late"
    )
    band = when(col("max_days_late").isNull(), "no_history")
    for name, upper_bound in LATENESS_BANDS.items():
        band = band.when(col("max_days_late") <= upper_bound, name)
    applications = star.staged("loan_applications").select(BORROWER_KEY, "target")
    return (
        lookup_join(applications, BORROWER_KEY, max_lateness)
        .groupBy(band.otherwise("over_90").alias("lateness_band"))
        .agg(
            count("*").alias("total_applications"),
            count_if(col("target") == 1).alias("total_defaults"),
            percentage("target").alias("default_rate_pct"),
        )
    )


def _top_delays_per_loan(payments: DataFrame, loans: DataFrame, k: int) -> DataFrame:
    """Filter to the top k payments per loan before the join, since these contain each borrower's top k."""
    top_delays = top_k_per_group(
        payments.select(*PAYMENT_COLUMNS), [LOAN_KEY], lateness_order(), k
    )
    return top_delays.join(loans.select(LOAN_KEY, BORROWER_KEY), LOAN_KEY)


def _top_delays_per_borrower(payments: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        payments, [BORROWER_KEY], lateness_order(), k, LATENESS_RANK_COL
    )
    return ranked.select(BORROWER_KEY, *PAYMENT_COLUMNS, LATENESS_RANK_COL)


def _sum_lateness_by_loan(payments: DataFrame, loans: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum("days_late").alias("total_days"),
        count("days_late").alias("known_days"),
    ]
    return (
        payments.groupBy(LOAN_KEY)
        .agg(*agg_exprs)
        .join(loans.select(LOAN_KEY, BORROWER_KEY), LOAN_KEY)
        .drop(LOAN_KEY)
    )


def _get_payments_and_loans(star: StarSchema) -> tuple[DataFrame, DataFrame]:
    return star.staged("installments"), star.staged("previous_loans")
