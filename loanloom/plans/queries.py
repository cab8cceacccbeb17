"""Entry points that run the pipelines on a directory of Parquet tables.

Results are written to ``output`` if provided, or else to a new warehouse in the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.marts.build import build_marts
from loanloom.marts.star import load_star_schema
from loanloom.plans import analyses, dashboard, refresh
from loanloom.reports import saved_cohorts
from loanloom.reports.cohort import DEFAULT_COHORT, Cohort
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a working copy from the raw input and return portfolio KPIs and test failures before and after."""
    source_tables = TableFolder(spark, data_dir)
    return refresh.refresh(Warehouse.working_copy(source_tables), source_tables)


def reports_from_layouts(
    spark: SparkSession, data_dir: str, num_buckets: int | None = None
) -> DataFrame:
    """Bucket a working copy by borrower and loan, publish the three analyses and return control totals."""
    warehouse = Warehouse.working_copy(TableFolder(spark, data_dir))
    return analyses.compute_control_totals(
        analyses.publish_analyses(warehouse, num_buckets)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Build the marts once, publish the dashboard's eight result sets and return a summary of each."""
    warehouse = Warehouse.working_copy(TableFolder(spark, data_dir))
    return dashboard.publish_dashboard(
        build_marts(warehouse), output or warehouse, cohort
    )


def payment_page(
    spark: SparkSession,
    data_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    output: Warehouse | None = None,
) -> DataFrame:
    """Publish the payment page and return the top 20 borrowers by average days late among its 500 records."""
    output = output or Warehouse.scratch(spark)
    return dashboard.publish_payment_page(
        load_star_schema(spark, data_dir), output, cohort
    )


def top_risky_borrowers(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Publish and return the watch lists of defaulted and non-defaulted applications."""
    return dashboard.publish_watch_lists(
        load_star_schema(spark, data_dir), output or Warehouse.scratch(spark)
    )


def cohort_cube(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Publish and return the cube of totals by gender, education and income band."""
    output = output or Warehouse.scratch(spark)
    return output.publish(
        "cohort_cube", saved_cohorts.cube(load_star_schema(spark, data_dir))
    )


def cohort_cube_lookup(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Publish the cube and compute the metrics for every saved cohort filter from the cube alone."""
    cohort_filters_df = TableFolder(spark, data_dir)["cohort_filters"]
    return saved_cohorts.look_up(
        cohort_cube(spark, data_dir, output), cohort_filters_df
    )
