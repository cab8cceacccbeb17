"""Portfolio overview reports: KPIs, default rates by group and the loan amount distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc_nulls_first, lit, when

from loanloom.functions.aggregates import (
    COPIES_COLUMN,
    count_where,
    sum_money,
    percentage,
    rounded_mean,
)
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import DIM_BORROWERS, StarSchema
from loanloom.operators.frames import create_literal_df
from loanloom.operators.histogram import histogram
from loanloom.operators.joins import lookup_join
from loanloom.operators.numbering import number_rows
from loanloom.reports.cohort import ALL, DEFAULT_COHORT, Cohort

_DISTRIBUTION_COLUMNS = (
    "loan_amount",
    "target",
    "income",
    "occupation_type",
    "years_employed",
    "gender",
    "education",
)


def default_rate_pct() -> Column:
    """Return the weighted default rate as a percentage, ignoring rows with a null ``target``."""
    return percentage("target", COPIES_COLUMN).alias("default_rate_pct")


def kpis(star: StarSchema) -> DataFrame:
    """Return the five KPIs in one row. For an empty portfolio, the application count is 0 and the rest are null."""
    return star.weighted_fact("target", "income", "loan_amount").agg(
        coalesce(F.sum(COPIES_COLUMN), lit(0)).alias("total_applications"),
        default_rate_pct(),
        rounded_mean("income", COPIES_COLUMN).alias("avg_income"),
        rounded_mean("loan_amount", COPIES_COLUMN).alias("avg_loan_amount"),
        count_where(col("target") == 1, COPIES_COLUMN).alias("total_defaults"),
    )


def risk_by_education(star: StarSchema) -> DataFrame:
    """Compute the default rate and mean loan amount per non-null education level, highest rate first."""
    return (
        star.weighted_fact("education", "target", "loan_amount")
        .filter(col("education").isNotNull())
        .groupBy("education")
        .agg(
            F.sum(COPIES_COLUMN).alias("total_applications"),
            default_rate_pct(),
            rounded_mean("loan_amount", COPIES_COLUMN).alias("avg_loan_amount"),
        )
        .orderBy(desc_nulls_first("default_rate_pct"), "education")
    )


def risk_by_occupation(
    star: StarSchema, more_rows_than: int = 100, k: int = 15
) -> DataFrame:
    """Return the top ``k`` occupations by default rate, excluding groups too small for a reliable rate."""
    return (
        star.weighted_fact("occupation_type", "target")
        .filter(col("occupation_type").isNotNull())
        .groupBy("occupation_type")
        .agg(F.sum(COPIES_COLUMN).alias("total"), default_rate_pct())
        .filter(col("total") > more_rows_than)
        .orderBy(desc_nulls_first("default_rate_pct"), "occupation_type")
        .limit(k)
    )


def education_options(star: StarSchema) -> DataFrame:
    """Return the education filter options: ``All`` as option 0, then every level in byte order."""
    levels = star[DIM_BORROWERS].select("education").dropna().distinct()
    numbered = number_rows(levels, "option_no", [asc("education")]).rows
    options = numbered.select(col("option_no").cast("int"), "education")
    return create_literal_df(
        options.sparkSession, [(0, ALL)], options.schema
    ).unionByName(options)


def loan_distribution(star: StarSchema, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Return the cohort's fact rows with a non-null loan amount, including outcome, employment and demographics."""
    return star.fact(*_DISTRIBUTION_COLUMNS).filter(
        cohort.matches() & col("loan_amount").isNotNull()
    )


def loan_amount_histogram(
    star: StarSchema, cohort: Cohort = DEFAULT_COHORT, bins: int = 60
) -> DataFrame:
    """Count the cohort's ``applications`` per outcome and loan amount bin."""
    cohort_fact = star.weighted_fact("target", "loan_amount", *cohort.columns).filter(
        cohort.matches()
    )
    return histogram(
        cohort_fact, "loan_amount", bins, count="applications", series=["target"]
    )


def credit_exposure_by_type(star: StarSchema) -> DataFrame:
    """Compute bureau exposure per credit type and status, including the amount held by defaulters.

    Pre-aggregating by borrower keeps the join small and replaces a distinct count with a plain count.
    """
    group_cols = ["credit_type", "credit_active"]
    bureau_records = star.staged("bureau_records")
    borrower_totals = bureau_records.groupBy(BORROWER_KEY, *group_cols).agg(
        count("*").alias("records"),
        F.sum("credit_amount").alias("credit"),
        F.sum("overdue_amount").alias("overdue"),
    )
    defaults = star.staged("loan_applications").filter(col("target") == 1)
    defaulters = (
        defaults.select(BORROWER_KEY).distinct().withColumn("has_defaulted", lit(True))
    )
    return (
        lookup_join(borrower_totals, BORROWER_KEY, defaulters, keys_from=bureau_records)
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("borrowers"),
            sum_money("credit").alias("total_credit_amount"),
            sum_money("overdue").alias("total_overdue_amount"),
            sum_money(when(col("has_defaulted"), col("credit"))).alias(
                "defaulter_credit_amount"
            ),
        )
    )
