import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, lit, ntile, row_number

from loanloom.operators.copies import collapse_duplicates, explode_copies
from loanloom.operators.numbering import number_rows, with_weighted_ntile, with_ntile
from loanloom.operators.ranking import ascending_nulls_last
from loanloom.operators.selection import find_positions
from tests.support import (
    get_executed_plan,
    fail_first_task_attempt,
    frame,
    largest_partition_share,
    collect_rows,
)

values = st.none() | st.integers(0, 5)


@given(st.lists(values, max_size=40), st.integers(1, 5))
@example([], 4)
@example([3, None, 3], 4)
@example([1] * 10, 4)
def test_with_ntile_matches_row_number_and_ntile_windows(
    spark, as_if_large, incomes, num_tiles
):
    df = frame(spark, "id bigint, income int", enumerate(incomes)).repartition(3)
    order_by = ascending_nulls_last("income", "id")
    global_window = Window.orderBy(*order_by)
    expected_df = df.select(
        "*", row_number().over(global_window), ntile(num_tiles).over(global_window)
    )
    assert collect_rows(
        with_ntile(df, order_by, num_tiles, "position", "tile")
    ) == collect_rows(expected_df)


@given(st.lists(st.tuples(values, st.integers(1, 30)), max_size=20), st.integers(1, 5))
@example([], 4)
@example([(1, 2)], 4)
@example([(0, 1), (1, 100), (None, 1)], 4)
def test_weighted_ntile_matches_ntile_over_exploded_rows(
    spark, as_if_large, weighted_rows, num_tiles
):
    df = frame(spark, "income int, copies bigint", weighted_rows).repartition(3)
    order_by = ascending_nulls_last("income")
    expected_df = explode_copies(df).select(
        "income", ntile(num_tiles).over(Window.orderBy(*order_by)).alias("tile")
    )
    actual_df = with_weighted_ntile(df, ["income"], num_tiles, "tile")
    assert collect_rows(collapse_duplicates(actual_df)) == collect_rows(
        collapse_duplicates(expected_df)
    )


def test_find_positions_is_exact_with_small_sample_size(spark):
    weighted_rows = [
        (None if n % 9 == 0 else n % 4, n % 700, 1 + 200 * (n > 990))
        for n in range(1000)
    ]
    sorted_rows = sorted(weighted_rows, key=lambda row: (row[0] is None, row[:2]))
    keys = [row[:2] for row in sorted_rows for _ in range(row[2])]
    positions = [0, len(keys) // 3, len(keys) - 1]
    df = frame(spark, "income decimal(15,2), id bigint, copies bigint", weighted_rows)
    actual = find_positions(df, ["income", "id"], positions, len(keys), sample_size=100)
    expected_keys = [keys[position] for position in positions]
    assert actual == [
        (key, keys.index(key), keys.index(key) + keys.count(key))
        for key in expected_keys
    ]


def test_row_numbers_begin_at_start_value(spark):
    numbered = number_rows(spark.range(3), "n", [desc("id")], start=2**33)
    assert collect_rows(numbered.rows) == [(0, 2**33 + 2), (1, 2**33 + 1), (2, 2**33)]
    assert numbered.last == 2**33 + 2
    assert number_rows(spark.range(0), "n", [asc("id")], start=8).last == 7


def test_numbering_stays_distributed_when_all_sort_keys_are_equal(spark, as_if_large):
    tied_df = spark.range(0, 8000, 1, 16).select(lit(0).alias("income"))
    numbered_df = number_rows(tied_df, "n", ascending_nulls_last("income")).rows
    assert [n for _, n in collect_rows(numbered_df)] == list(range(1, 8001))
    assert largest_partition_share(numbered_df) < 0.25
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_row_numbers_are_stable_across_task_retries(spark, as_if_large):
    numbered_df = number_rows(
        spark.range(500).select((col("id") % 3).alias("tie"), "id"), "n", ["tie"]
    ).rows
    assert collect_rows(fail_first_task_attempt(numbered_df)) == collect_rows(
        numbered_df
    )


def test_with_ntile_rejects_zero_tiles(spark):
    with pytest.raises(ValueError, match="at least one tile"):
        with_ntile(spark.range(3), ascending_nulls_last("id"), 0, "position", "tile")
