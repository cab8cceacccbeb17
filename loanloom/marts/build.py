"""Full refresh of the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import (
    DIM_BORROWERS,
    DIM_CREDIT_PROFILE,
    DIM_EMPLOYMENT,
    DIM_PREVIOUS_LOAN_SUMMARY,
    DIMENSIONS,
    FACT,
    MARTS,
    StarSchema,
)
from loanloom.operators.frames import union_with_label
from loanloom.schemas import TABLES
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Snapshot, Warehouse

BUILT_FROM = "built_from"


def view_name(table: str) -> str:
    return f"stg_{table}"


def register_staging_views(star: StarSchema) -> None:
    """Register the six staging views as temporary views in this session."""
    for table in TABLES:
        star.staged(table).createOrReplaceTempView(view_name(table))


def register_marts(star: StarSchema) -> None:
    """Register the five marts as temporary views in this session."""
    for mart in MARTS:
        star[mart].createOrReplaceTempView(mart)


def build_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Rebuild one mart directly from the source tables and return the published result."""
    snapshot = warehouse.snapshot()
    return publish_mart(name, StarSchema(snapshot)[name], snapshot)


def build_marts(warehouse: Warehouse) -> StarSchema:
    """Rebuild the four dimensions, then rebuild the fact table from the published dimensions.

    If the build is interrupted, each mart remains at its last complete version.
    """
    snapshot = warehouse.snapshot()
    star = StarSchema(snapshot)
    dimensions = run_concurrently_by_name(
        warehouse.spark,
        lambda name: publish_mart(name, star[name], snapshot),
        DIMENSIONS,
    )
    fact_df = publish_mart(FACT, StarSchema(snapshot, dimensions)[FACT], snapshot)
    return StarSchema(snapshot, {**dimensions, FACT: fact_df})


def publish_mart(name: str, rows: DataFrame, built_from: Snapshot) -> DataFrame:
    """Overwrite a mart and record its source table versions as the starting point for incremental merges."""
    return built_from.warehouse.publish(
        name, rows, notes={BUILT_FROM: built_from.versions}
    )


def describe_models(spark: SparkSession, star: StarSchema) -> DataFrame:
    """Count the columns, rows and distinct keys (first column) of each registered view and mart."""

    def compute_stats(df: DataFrame, kind: str) -> DataFrame:
        return df.agg(
            lit(kind).alias("kind"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
        )

    view_stats = {
        name: compute_stats(spark.table(name), "view")
        for name in map(view_name, TABLES)
    }
    return union_with_label(
        view_stats | {name: compute_stats(star[name], "table") for name in MARTS},
        "model_name",
    )


def describe_borrowers(star: StarSchema) -> DataFrame:
    """Summarize all five marts for reconciliation, with one row per borrower found in any of them."""
    fact_aggs = (
        count("*").alias("fact_rows"),
        F.max("application_id").alias("last_application_id"),
        F.sum("total_credit_amount").alias("fact_credit"),
        F.sum("total_previous_loan_amount").alias("fact_previous"),
    )
    summaries = (
        star[DIM_BORROWERS].select(BORROWER_KEY, "income", "family_status"),
        star[DIM_CREDIT_PROFILE].select(
            BORROWER_KEY, "total_bureau_records", "total_overdue_amount"
        ),
        star[DIM_PREVIOUS_LOAN_SUMMARY].select(
            BORROWER_KEY, "previous_loan_count", "avg_previous_loan_amount"
        ),
        star[DIM_EMPLOYMENT].groupBy(BORROWER_KEY).agg(count("*").alias("jobs")),
        star[FACT].groupBy(BORROWER_KEY).agg(*fact_aggs),
    )
    joined = reduce(
        lambda left, right: left.join(right, BORROWER_KEY, "full"), summaries
    )
    return joined.fillna(0, ["jobs", "fact_rows"])
