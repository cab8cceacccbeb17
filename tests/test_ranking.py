import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, lit, nullif

from loanloom.operators.copies import (
    COPY_NO_COL,
    collapse_duplicates,
    explode_copies,
    except_all,
)
from loanloom.operators.ranking import (
    first_per_key,
    top_k,
    top_k_per_group,
    top_k_with_ties,
)
from tests.support import (
    get_executed_plan,
    frame,
    largest_partition_share,
    collect_rows,
    settings,
)

values = st.none() | st.integers(0, 3)


@given(
    st.lists(st.tuples(values, values, values, st.integers(1, 4)), max_size=30),
    st.integers(1, 12),
)
@example([(1, 5, 5, 1)] * 12 + [(1, 4, 9, 1)], 10)
@example([(None, 2, 0, 9), (None, 1, 0, 3), (None, 0, 0, 1)], 10)
def test_weighted_ranks_match_rank_over_exploded_rows(
    spark, as_if_large, weighted_rows, k
):
    df = frame(
        spark, "outcome int, overdue int, credit int, copies bigint", weighted_rows
    )
    score_cols = ["overdue", "credit"]
    rank = F.rank().over(
        Window.partitionBy("outcome").orderBy(*map(desc_nulls_first, score_cols))
    )
    expected_df = (
        explode_copies(df)
        .drop(COPY_NO_COL)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    assert collect_rows(
        explode_copies(top_k_with_ties(df, ["outcome"], score_cols, k, "rank")).drop(
            COPY_NO_COL
        )
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("group_limit_threshold", ["1000", "1"])
def test_top_k_per_group_keeps_first_k_rows(spark, group_limit_threshold):
    df = spark.range(100).select(nullif(col("id") % 2, lit(1)).alias("group"), "id")
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold}
    ):
        actual = collect_rows(top_k_per_group(df, ["group"], [desc("id")], 2, "place"))
    assert actual == [(0, 96, 2), (0, 98, 1), (None, 97, 2), (None, 99, 1)]


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).select((col("id") % 2).alias("group"), "id")
    plan = get_executed_plan(top_k_per_group(df, ["group"], [desc("id")], 5))
    assert "5, Partial" in plan.partition("Exchange")[2]


def test_first_per_key_takes_all_columns_from_same_row(spark):
    candidates = [(1, None, 0), (1, "a", 1), (1, "Z", None), (2, None, None)]
    df = frame(spark, "key int, a string, b int", candidates)
    assert collect_rows(first_per_key(df, ["key"])) == [(1, "Z", None), (2, None, None)]
    assert collect_rows(first_per_key(df, ["key"], [desc("b")]))[0] == (1, "a", 1)


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(1000), [desc("id")], 2, "place")
    assert collect_rows(top_df) == [(998, 2), (999, 1)]
    assert "Exchange" not in get_executed_plan(top_df)


def test_collapse_and_explode_round_trip(spark):
    df = frame(
        spark, "a int, b string", [(1, None)] * 7 + [(None, None)] * 3 + [(1, "x")]
    )
    assert collect_rows(collapse_duplicates(df)) == [
        (1, "x", 1),
        (1, None, 7),
        (None, None, 3),
    ]
    assert collect_rows(
        explode_copies(collapse_duplicates(collapse_duplicates(df)), chunk=3).drop(
            COPY_NO_COL
        )
    ) == collect_rows(df)


def test_large_copy_count_is_exploded_across_partitions(spark):
    exploded_df = explode_copies(
        frame(spark, "a int, copies bigint", [(1, 10_005)]), chunk=50
    )
    assert [copy_no for _, copy_no in collect_rows(exploded_df)] == list(
        range(1, 10_006)
    )
    assert largest_partition_share(exploded_df) < 0.25


@given(
    st.lists(st.tuples(values, values), max_size=25),
    st.lists(st.tuples(values, values), max_size=25),
)
@example([(None, 1)] * 3, [(None, 1), (1, None)])
def test_except_all_matches_builtin(spark, left_rows, right_rows):
    left_df, right_df = (
        frame(spark, "a int, b int", rows) for rows in (left_rows, right_rows)
    )
    assert collect_rows(except_all(left_df, right_df)) == collect_rows(
        left_df.exceptAll(right_df)
    )
