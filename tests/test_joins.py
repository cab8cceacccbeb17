import pytest
from pyspark.sql.functions import col, lit, when

from loanloom.operators.checks import find_orphan_keys
from loanloom.operators.joins import lookup_join, prefilter_by_keys, star_join
from loanloom.operators.skew import find_hot_keys
from loanloom.scratch import spool
from tests.support import (
    get_executed_plan,
    largest_partition_share,
    collect_rows,
    settings,
)

HOT_KEY = 7

# Eight balanced partitions hold 12.5% of the rows each; an unsalted hot key would put over 33% in one.
MAX_PARTITION_SHARE = 0.25


def make_skewed_df(spark, hot_key=HOT_KEY, name="row"):
    """Create a DataFrame of 3,000 rows, a third of which share ``hot_key``."""
    key = when(col("id") % 3 == 0, lit(hot_key).cast("long")).otherwise(col("id") + 10)
    return spark.range(0, 3000, 1, 4).select(key.alias("key"), col("id").alias(name))


def make_unique_key_df(spark, keys=2000, name="value"):
    return spark.range(keys).select(col("id").alias("key"), (col("id") * 2).alias(name))


@pytest.mark.parametrize("hot", [HOT_KEY, None])
def test_detects_only_hot_keys(spark, as_if_large, hot):
    assert find_hot_keys(make_skewed_df(spark, hot), "key") == {hot: 16}
    assert find_hot_keys(make_unique_key_df(spark), "key") == {}
    assert find_hot_keys(make_unique_key_df(spark, keys=0), "key") == {}


def test_hot_key_detection_skips_small_inputs(spark):
    assert find_hot_keys(make_skewed_df(spark), "key") == {}


@pytest.mark.parametrize("hot", [HOT_KEY, None, -1])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, as_if_large, how, hot):
    df = make_skewed_df(spark, hot)
    lookup_df = make_unique_key_df(spark)
    assert collect_rows(lookup_join(df, "key", lookup_df, how=how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = make_skewed_df(spark)
    lookup_df = make_unique_key_df(spark)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(df, "key", lookup_df)) < MAX_PARTITION_SHARE
    )


def test_left_side_is_shuffled_once_for_multiple_lookups(spark, as_if_large):
    lookup_dfs = [make_unique_key_df(spark, 1000 + n, f"value_{n}") for n in range(3)]
    plan = get_executed_plan(lookup_join(make_skewed_df(spark), "key", *lookup_dfs))
    assert plan.count("Exchange hashpartitioning") == 1 + len(lookup_dfs)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(make_skewed_df(spark), "key", make_unique_key_df(spark), how="full")


def test_star_join_handles_skew_in_detail_table(spark, as_if_large):
    df = make_unique_key_df(spark, 3000, "row")
    lookup_df = make_unique_key_df(spark)
    details_df = make_skewed_df(spark, name="detail")
    joined_df = star_join(df, "key", [lookup_df], details_df)
    assert collect_rows(joined_df) == collect_rows(
        df.join(lookup_df, "key", "left").join(details_df, "key", "left")
    )
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


@pytest.mark.parametrize("hot", [HOT_KEY, None])
def test_star_join_handles_skew_on_both_sides(spark, as_if_large, hot):
    df = make_skewed_df(spark, hot).filter("row < 300")
    duplicate_details_df = make_skewed_df(spark, hot).filter("row < 150").select("key")
    joined_df = star_join(df, "key", [], duplicate_details_df)
    assert collect_rows(joined_df) == collect_rows(
        df.join(duplicate_details_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_is_prefiltered_with_semi_join(spark, how):
    incoming_df = make_skewed_df(spark).withColumn("key", col("key") % 50 - 5)
    existing_df = make_unique_key_df(spark, 100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined_df = lookup_join(incoming_df, "key", existing_df, how=how)
        assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
        assert collect_rows(joined_df) == collect_rows(
            incoming_df.join(existing_df, "key", how)
        )
        assert prefilter_by_keys(existing_df, "key", to=incoming_df).count() == 45


def test_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(spark):
    existing_df = make_unique_key_df(spark, 100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert (
            prefilter_by_keys(
                existing_df, "key", to=make_unique_key_df(spark, 128)
            ).count()
            == 128
        )
        assert (
            prefilter_by_keys(existing_df, "key", to=make_unique_key_df(spark, 129))
            is existing_df
        )


def test_star_join_handles_skew_from_many_to_many_fanout(spark, as_if_large):
    def make_join_input(name: str, repeats: int):
        key = when(col("id") < repeats, -1).otherwise(col("id"))
        return spark.range(0, 200_000, 1, 4).select(
            key.alias("key"), col("id").alias(name)
        )

    df = make_join_input("row", 2_000)
    details_df = make_join_input("detail", 4_000)
    assert find_hot_keys(df, "key") == find_hot_keys(details_df, "key") == {}
    joined_df = star_join(df, "key", [], details_df)
    assert joined_df.count() == 2_000 * 4_000 + 198_000
    assert largest_partition_share(joined_df) < 0.5


@pytest.mark.parametrize(
    ("keys", "letters", "broadcast"),
    [(2_000, 1, True), (20_000, 1, False), (2_000, 500, False)],
)
def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_threshold(
    spark, keys, letters, broadcast
):
    df = make_skewed_df(spark)
    lookup_df = spool(
        make_unique_key_df(spark, keys).withColumn("value", lit("x" * letters))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        baseline_df = df.join(lookup_df, "key", "left")
        joined_df = lookup_join(df, "key", lookup_df)
        assert "BroadcastExchange" in get_executed_plan(baseline_df)
        assert ("BroadcastExchange" in get_executed_plan(joined_df)) == broadcast
        assert collect_rows(joined_df) == collect_rows(baseline_df)


def test_star_join_broadcasts_only_if_uncompressed_size_is_within_threshold(spark):
    df = make_skewed_df(spark)
    small_df = spool(make_unique_key_df(spark, 100, "few"))
    large_df, details_df = (
        spool(make_unique_key_df(spark, 10_000, name)) for name in ("many", "detail")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        baseline_df = (
            df.join(small_df, "key", "left")
            .join(large_df, "key", "left")
            .join(details_df, "key", "left")
        )
        joined_df = star_join(df, "key", [small_df, large_df], details_df)
        assert get_executed_plan(baseline_df).count("BroadcastHashJoin") == 3
        assert get_executed_plan(joined_df).count("BroadcastHashJoin") == 1
        assert collect_rows(joined_df) == collect_rows(baseline_df)


def test_inner_join_does_not_broadcast_left_side_with_underestimated_size(spark):
    df = spool(make_unique_key_df(spark, 20_000, "row"))
    lookup_df = make_unique_key_df(spark, 100_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        baseline_df = df.join(lookup_df, "key")
        joined_df = lookup_join(df, "key", lookup_df, how="inner")
        assert "BroadcastExchange" in get_executed_plan(baseline_df)
        assert "BroadcastExchange" not in get_executed_plan(joined_df)
        assert collect_rows(joined_df) == collect_rows(baseline_df)


def test_orphan_check_does_not_broadcast_parent_with_underestimated_size(spark):
    parent_df = spool(make_unique_key_df(spark, 20_000).select("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        orphans_df = find_orphan_keys(
            make_unique_key_df(spark, 20_001), "key", parent_df
        )
        assert "BroadcastExchange" not in get_executed_plan(orphans_df)
        assert collect_rows(orphans_df) == [(20_000, 1)]
