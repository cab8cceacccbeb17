import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from loanloom.ingest import queries
from loanloom.operators.copies import COPY_NO_COL, collapse_duplicates, explode_copies
from loanloom.operators.sampling import (
    is_sampled,
    sample_fraction,
    sample_independently,
    sample_n,
    sample_hash,
)
from tests.support import collect_rows, run_sql


def make_df_with_null_duplicates(spark, count=3000):
    """Build a DataFrame in which every third row is null and the rest are distinct."""
    return spark.range(count).select(when(col("id") % 3 > 0, col("id")).alias("value"))


def is_within_sampling_tolerance(
    sample_size: int, population_size: int, fraction: float
) -> bool:
    return abs(sample_size - fraction * population_size) <= 4 * math.sqrt(
        population_size * fraction * (1 - fraction)
    )


@pytest.mark.parametrize(
    ("count", "fraction", "size"),
    [
        (0, 0.5, 0),
        (1, 0.5, 0),
        (3, 0.5, 2),
        (5, 0.5, 2),
        (35, 0.1, 4),
        (45, 0.1, 4),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, count, fraction, size):
    assert (
        sample_fraction(make_df_with_null_duplicates(spark, count), fraction).count()
        == size
    )


@pytest.mark.parametrize("sort_limit", [1, 10_000])
def test_sample_matches_global_sort_by_hash(spark, sort_limit):
    df = make_df_with_null_duplicates(spark)
    numbered_df = explode_copies(collapse_duplicates(df))
    expected_df = (
        numbered_df.orderBy(sample_hash(numbered_df.columns, seed=5))
        .limit(900)
        .drop(COPY_NO_COL)
    )
    assert collect_rows(
        sample_fraction(df, 0.3, seed=5, sort_limit=sort_limit)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("sample", [sample_fraction, sample_independently])
def test_sample_depends_on_seed_but_not_on_order_or_partitioning(spark, sample):
    df = make_df_with_null_duplicates(spark)
    sampled_rows = collect_rows(sample(df, 0.2))
    assert (
        collect_rows(sample(df.orderBy(desc("value")).repartition(5), 0.2))
        == sampled_rows
    )
    assert collect_rows(sample(df, 0.2, seed=1)) != sampled_rows


@pytest.mark.parametrize("sample", [sample_fraction, sample_independently])
def test_duplicate_rows_are_sampled_independently(spark, sample):
    sampled_rows = collect_rows(sample(make_df_with_null_duplicates(spark), 0.2))
    assert is_within_sampling_tolerance(sampled_rows.count((None,)), 1000, 0.2)
    assert is_within_sampling_tolerance(
        sum(value is not None and value < 1500 for (value,) in sampled_rows), 1000, 0.2
    )


def test_smaller_sample_is_subset_of_larger_sample(spark):
    smaller, larger = (
        set(collect_rows(spark.range(2000).filter(is_sampled(["id"], f, seed=3))))
        for f in (0.1, 0.3)
    )
    assert smaller < larger


def test_sample_n_is_capped_at_input_size(spark):
    assert sample_n(spark.range(5), ["id"], 300).count() == 5
    assert sample_n(spark.range(5000), ["id"], 300).distinct().count() == 300


@pytest.mark.parametrize("fraction", [-0.1, 1.5])
def test_out_of_range_fraction_is_rejected(spark, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_fraction(spark.range(5), fraction)


def test_payment_sample_is_ten_percent_of_unmodified_rows(spark, data_dir):
    sample_df = queries.sample_fraction(spark, data_dir)
    population_counts = Counter(
        run_sql(f"SELECT {', '.join(sample_df.columns)} FROM raw_payments", data_dir)
    )
    sample_counts = Counter(collect_rows(sample_df))
    assert sample_counts.total() == round(population_counts.total() / 10)
    assert sample_counts <= population_counts
