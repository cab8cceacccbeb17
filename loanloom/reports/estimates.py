"""Estimates with known error bounds, using fixed-size sketches instead of sorts and exact distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from loanloom.functions.aggregates import mean
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY
from loanloom.marts.star import DIM_BORROWERS, FACT, StarSchema
from loanloom.operators.joins import lookup_join
from loanloom.operators.sampling import (
    DEFAULT_SEED,
    sample_copies,
    sample_independently,
)
from loanloom.scratch import spool

# A percentile's relative rank error is at most 1 / accuracy from the sketch plus 1 / (2 * points) from merging.
PERCENTILE_ACCURACY = 10_000
_POINTS_PER_MERGE_BUCKET = 2_000

# Each HyperLogLog sketch has 2^15 registers, for a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# Per-partition sketches are merged into this many buckets before the final merge.
_MERGE_BUCKETS = 1024


def estimate_default_rates(
    star: StarSchema, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate default rates by education level from a reproducible sample of fact rows with a known outcome.

    With m ``sampled_rows``, a rate p has a standard error of sqrt(p * (1 - p) / m). Only the sampled rows
    are joined to the borrower dimension.
    """
    applications_df = star.weighted_fact(
        "application_id", BORROWER_KEY, "target"
    ).filter(col("target").isin(0, 1))
    # A materialized fact table stores an application's rows individually; a derived one uses one weighted row.
    sampled_df = (sample_independently if FACT in star.built else sample_copies)(
        applications_df, fraction, seed
    )
    education_df = star[DIM_BORROWERS].select(BORROWER_KEY, "education").dropna()
    return (
        lookup_join(
            spool(sampled_df.drop("application_id")),
            BORROWER_KEY,
            education_df,
            how="inner",
        )
        .groupBy("education")
        .agg(F.count("*").alias("sampled_rows"), mean("target").alias("default_rate"))
    )


def income_cutpoints(star: StarSchema) -> DataFrame:
    """Estimate the fact table's income quartile boundaries, overall and per education level."""
    scopes = array(lit("overall"), when(col("education").isNotNull(), "education"))
    education = when(col("scope_name") == "education", col("education"))
    scoped_df = (
        star.fact("education", "income")
        .withColumn("scope_name", explode(scopes))
        .dropna(subset=["scope_name", "income"])
        .withColumn("education", education)
    )
    return estimate_percentiles(
        scoped_df, ["scope_name", "education"], "income", [25, 50, 75], count="incomes"
    )


def lateness_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the p50, p90 and p99 of non-null ``days_late`` per loan type."""
    payments_df = star.staged("installments").select(LOAN_KEY, "days_late").dropna()
    loans_df = star.staged("previous_loans").select(LOAN_KEY, "loan_type")
    joined_df = lookup_join(payments_df, LOAN_KEY, loans_df, how="inner")
    return estimate_percentiles(
        joined_df, ["loan_type"], "days_late", [50, 90, 99], count="payments"
    )


def estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    count: str,
) -> DataFrame:
    """Estimate percentiles of ``column`` for each group with at least one non-null value.

    Percentile columns are named like ``p50``, and ``count`` names the column holding the non-null count.

    Spark merges all of a group's percentile sketches in a single task. To limit that task's input, each
    bucket of partitions reduces its sketch to evenly spaced quantile points, weighted by its value count.
    The final task then processes at most buckets * points rows per group, regardless of table size.
    """
    quantiles = ", ".join(
        f"{(i + 0.5) / _POINTS_PER_MERGE_BUCKET}D"
        for i in range(_POINTS_PER_MERGE_BUCKET)
    )
    points = percentile_approx(column, expr(f"array({quantiles})"), PERCENTILE_ACCURACY)
    group_window = Window.partitionBy(*group_cols)
    weight_windows = {"up_to": group_window.orderBy(column), "total": group_window}

    def build_percentile_expr(percentile: int) -> Column:
        meets_threshold = col("up_to") / col("total") >= percentile / 100
        return F.min(when(meets_threshold, col(column))).alias(f"p{percentile}")

    return (
        df.withColumn("lot", _merge_bucket_id())
        .groupBy(*group_cols, "lot")
        .agg(F.count(column).alias("weight"), points.alias("points"))
        .select(*group_cols, "weight", explode("points").alias(column))
        .groupBy(*group_cols, column)
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                name: F.sum("weight").over(window)
                for name, window in weight_windows.items()
            }
        )
        .groupBy(*group_cols)
        .agg(
            expr(f"max(total) DIV {_POINTS_PER_MERGE_BUCKET}").alias(count),
            *map(build_percentile_expr, percentiles),
        )
    )


def estimate_distinct_loans(raw_payments: DataFrame) -> DataFrame:
    """Estimate the distinct loan count per delivery and cumulatively across deliveries.

    The cumulative count merges sketches, so its window processes only one small row per delivery.
    """
    sketch_agg = hll_sketch_agg("sk_id_prev", DISTINCT_SKETCH_BITS)
    merge_agg = hll_union_agg("sketch")
    return _aggregate_sketches(
        raw_payments, ["delivery_no"], sketch_agg, merge_agg
    ).select(
        "delivery_no",
        col("rows").alias("rows_received"),
        hll_sketch_estimate("sketch").alias("loans"),
        hll_sketch_estimate(merge_agg.over(Window.orderBy("delivery_no"))).alias(
            "loans_so_far"
        ),
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.002) -> DataFrame:
    """Return every ``key_value`` that occurs in at least ``min_share`` of the rows with a non-null key.

    Keys below half of ``min_share`` are never returned. A single pass builds a frequent-items sketch whose
    ``estimated_rows`` error is less than a quarter of the threshold, so filtering at three quarters of the
    threshold satisfies both guarantees.
    """
    max_items_tracked = lit(round(20 / min_share))
    sketch_agg = call_function("approx_top_k_accumulate", col(key), max_items_tracked)
    merge_agg = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share))
    )
    keyed_df = df.filter(col(key).isNotNull()).withColumn("column_name", lit(key))
    return (
        _aggregate_sketches(keyed_df, ["column_name"], sketch_agg, merge_agg)
        .select("rows", inline(top_items))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("key_value"), col("count").alias("estimated_rows"))
    )


def _aggregate_sketches(
    df: DataFrame, group_cols: Sequence[str], sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Return the row count (``rows``) and merged ``sketch`` for each group.

    A large table has hundreds of thousands of partitions, each with its own sketch. Two-stage aggregation
    avoids sending them all to a single task.
    """
    bucketed_df = df.withColumn("lot", _merge_bucket_id())
    partial_df = bucketed_df.groupBy(*group_cols, "lot").agg(
        F.count("*").alias("rows"), sketch_agg.alias("sketch")
    )
    return partial_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("rows"), merge_agg.alias("sketch")
    )


def _merge_bucket_id() -> Column:
    return spark_partition_id() % _MERGE_BUCKETS
