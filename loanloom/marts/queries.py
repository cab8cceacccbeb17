"""Mart jobs that read a directory of Parquet tables and write output to the cluster's shared directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanloom.ingest.loader import Load, load_each_delivery
from loanloom.marts import build, incremental, layout
from loanloom.marts.star import (
    DIM_BORROWERS,
    DIM_CREDIT_PROFILE,
    DIM_EMPLOYMENT,
    DIM_PAYMENT_PROFILE,
    DIM_PREVIOUS_LOAN_SUMMARY,
    FACT,
    FACT_SOURCES,
    load_star_schema,
)
from loanloom.scratch import new_scratch_path
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse


def stg_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for borrowers."""
    return load_star_schema(spark, data_dir).staged("borrowers")


def stg_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for employment records, without the surrogate key."""
    return load_star_schema(spark, data_dir).staged("employment")


def stg_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for loan applications, without ``annuity`` and ``credit_term``."""
    return load_star_schema(spark, data_dir).staged("loan_applications")


def stg_bureau_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for bureau records."""
    return load_star_schema(spark, data_dir).staged("bureau_records")


def stg_previous_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for previous loans."""
    return load_star_schema(spark, data_dir).staged("previous_loans")


def stg_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view for installment payments."""
    return load_star_schema(spark, data_dir).staged("installments")


def _publish_mart(
    spark: SparkSession, data_dir: str, mart: str, output: Warehouse | None = None
) -> DataFrame:
    return (output or Warehouse.scratch(spark)).publish(
        mart, load_star_schema(spark, data_dir)[mart]
    )


def dim_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each borrower's demographics and income."""
    return _publish_mart(spark, data_dir, DIM_BORROWERS)


def dim_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each borrower's employment records."""
    return _publish_mart(spark, data_dir, DIM_EMPLOYMENT)


def dim_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each borrower's bureau record counts, exposure and overdue amount."""
    return _publish_mart(spark, data_dir, DIM_CREDIT_PROFILE)


def dim_previous_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the count, mean amount and total amount of each borrower's previous loans."""
    return _publish_mart(spark, data_dir, DIM_PREVIOUS_LOAN_SUMMARY)


def fact_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return loan applications enriched with borrower attributes, employment and credit history."""
    return _publish_mart(spark, data_dir, FACT)


def dim_payment_profile(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Write and return one payment summary row per borrower, replacing the version in ``output``."""
    return _publish_mart(spark, data_dir, DIM_PAYMENT_PROFILE, output)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five marts, register the six staging views, and return summary statistics for each."""
    star = build.build_marts(Warehouse.working_copy(TableFolder(spark, data_dir)))
    build.register_staging_views(star)
    return build.describe_models(spark, star)


def merge_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credit profile, load the raw bureau records, and merge them incrementally."""
    folder = TableFolder(spark, data_dir)
    tables = ["borrowers", "bureau_records"]
    warehouse = Warehouse.working_copy(folder, tables)
    build.build_mart(warehouse, DIM_CREDIT_PROFILE)
    Load(warehouse, folder).run(tables)
    return incremental.merge_credit_profile(warehouse)


def merge_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, load the raw input, and return the refreshed rows for the affected borrowers."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(folder, FACT_SOURCES)
    build.build_mart(warehouse, FACT)
    Load(warehouse, folder).run(FACT_SOURCES)
    return incremental.merge_affected_borrowers(warehouse, FACT)


def merge_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load each delivery in turn, run a single merge, and return a per-borrower summary."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(folder)
    build.build_marts(warehouse)
    load_each_delivery(warehouse, folder, FACT_SOURCES)
    return build.describe_borrowers(incremental.merge_marts(warehouse))


def clustered_payment_layout(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write loans and payments bucketed by loan id, then compute per-loan payment totals from that layout."""
    folder = TableFolder(spark, data_dir)
    location = new_scratch_path(spark, "payment-layout")
    prefix = f"by_loan_{uuid.uuid4().hex[:12]}"
    loans = folder["previous_loans"]
    payments = folder["installments"]
    return layout.PaymentLayout.write(
        loans, payments, location, prefix, buckets
    ).loan_totals()


def clustered_fact_layout(
    spark: SparkSession, data_dir: str, income_min: int = 0, income_max: int = 300_000
) -> DataFrame:
    """Write the fact table clustered by outcome and income, then query it for defaults in an income range."""
    fact_df = layout.write_fact_by_outcome(
        load_star_schema(spark, data_dir)[FACT], new_scratch_path(spark, "fact-layout")
    )
    return layout.filter_defaults_by_income(fact_df, income_min, income_max)
