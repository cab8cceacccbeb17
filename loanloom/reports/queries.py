"""Report queries that run directly on a directory of Parquet tables without building the marts first."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.marts.star import load_star_schema
from loanloom.operators.frames import union_with_label
from loanloom.operators.sampling import DEFAULT_SEED
from loanloom.reports import (
    estimates,
    income,
    lateness,
    payments,
    portfolio,
    saved_cohorts,
    watch_lists,
)
from loanloom.reports.cohort import DEFAULT_COHORT, Cohort
from loanloom.sources.folder import TableFolder


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five loan portfolio KPIs."""
    return portfolio.kpis(load_star_schema(spark, data_dir))


def risk_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and mean loan amount per education level."""
    return portfolio.risk_by_education(load_star_schema(spark, data_dir))


def risk_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 occupations by default rate among those with more than 100 applications."""
    return portfolio.risk_by_occupation(load_star_schema(spark, data_dir))


def education_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's education filter options in display order."""
    return portfolio.education_options(load_star_schema(spark, data_dir))


def loan_distribution(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's applications with loan amount, outcome, employment and demographics."""
    return portfolio.loan_distribution(load_star_schema(spark, data_dir), cohort)


def loan_amount_histogram(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT, bins: int = 60
) -> DataFrame:
    """Count a cohort's applications per outcome and loan amount bin."""
    return portfolio.loan_amount_histogram(
        load_star_schema(spark, data_dir), cohort, bins
    )


def credit_exposure_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau exposure per credit type and status, including the amount held by defaulters."""
    return portfolio.credit_exposure_by_type(load_star_schema(spark, data_dir))


def income_quartile_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded default rate, exposure and loan history metrics per income quartile."""
    return income.quartile_risk(load_star_schema(spark, data_dir))


def income_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics per income quartile, labelled and rounded for the dashboard."""
    return income.segments(load_star_schema(spark, data_dir))


def income_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number and quartile of each fact row, ordered by income."""
    return income.positions(load_star_schema(spark, data_dir))


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows ranked in the top 10 by overdue amount and exposure within each outcome."""
    return watch_lists.risk_ranking(load_star_schema(spark, data_dir))


def payment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's five most delayed payments with the borrower's mean lateness."""
    return payments.behavior(load_star_schema(spark, data_dir))


def borrower_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with its borrower's ID and mean lateness."""
    return payments.compare_to_borrower_mean(load_star_schema(spark, data_dir))


def cohort_payment_behavior(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's 500 most delayed payments, at most three per borrower."""
    return payments.cohort_behavior(load_star_schema(spark, data_dir), cohort)


def days_late_histogram(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT, bins: int = 50
) -> DataFrame:
    """Return a ``days_late`` histogram over the three most delayed payments of each cohort borrower."""
    top_delays = payments.get_cohort_most_delayed_payments(
        load_star_schema(spark, data_dir), cohort
    )
    return payments.compute_days_late_histogram(top_delays, bins)


def due_vs_paid_sample(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    n: int = 300,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly sample ``n`` rows from the three most delayed payments of each cohort borrower."""
    top_delays = payments.get_cohort_most_delayed_payments(
        load_star_schema(spark, data_dir), cohort
    )
    return payments.due_vs_paid_sample(top_delays, n, seed)


def late_payer_leaderboard(
    spark: SparkSession, data_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the top 20 borrowers by mean lateness across a whole cohort."""
    return payments.cohort_leaderboard(load_star_schema(spark, data_dir), cohort)


def default_rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate per band of the borrower's maximum historical lateness."""
    return payments.default_rate_by_lateness(load_star_schema(spark, data_dir))


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved cohort filter."""
    cohort_filters = TableFolder(spark, data_dir)["cohort_filters"]
    return saved_cohorts.compute_kpis(load_star_schema(spark, data_dir), cohort_filters)


def cohort_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 borrowers by mean lateness for each saved cohort filter."""
    cohort_filters = TableFolder(spark, data_dir)["cohort_filters"]
    return saved_cohorts.build_leaderboards(
        load_star_schema(spark, data_dir), cohort_filters
    )


def true_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loan's payment lateness relative to the due date."""
    return lateness.summarize_by_loan(TableFolder(spark, data_dir)["raw_payments"])


def late_payment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate and mean delay of late payments for each month before the current application."""
    return lateness.compute_monthly_trend(TableFolder(spark, data_dir)["raw_payments"])


def approx_sample_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the default rate per education level from a sample of the fact table."""
    return estimates.estimate_default_rates(
        load_star_schema(spark, data_dir), fraction, seed
    )


def approx_income_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income quartile boundaries, overall and per education level."""
    return estimates.income_cutpoints(load_star_schema(spark, data_dir))


def approx_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of payment lateness per loan type."""
    return estimates.lateness_percentiles(load_star_schema(spark, data_dir))


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct loan count per payment delivery and cumulatively across deliveries."""
    return estimates.estimate_distinct_loans(
        TableFolder(spark, data_dir)["raw_payments"]
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the borrower and loan keys that account for at least ``min_share`` of a raw table's rows."""
    folder = TableFolder(spark, data_dir)
    foreign_keys = {
        "raw_bureau": "sk_id_curr",
        "raw_previous": "sk_id_curr",
        "raw_payments": "sk_id_prev",
    }
    heavy_hitters = {
        name: estimates.find_heavy_hitters(folder[name], key, min_share)
        for name, key in foreign_keys.items()
    }
    return union_with_label(heavy_hitters, "table_name")
