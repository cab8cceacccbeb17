"""Hot key detection and salting to mitigate data skew."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    grouping,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from loanloom.operators.frames import union_with_label
from loanloom.operators.sizing import (
    estimate_size_bytes,
    is_small,
    get_shuffle_partitions,
)

_log = logging.getLogger(__name__)

# Key -> number of salt buckets. Null can be a hot key too.
HotKeys = dict[int | None, int]

# A salt bucket holds at most a quarter of an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 4
# Bytes of key data sampled per salt bucket, and the minimum sample count for a key to be considered.
_SAMPLE_BYTES_PER_SALT_BUCKET = 4 * 1024
_MIN_SAMPLE_OCCURRENCES = 20

# Target output rows per salt bucket in a many-to-many join, and the fraction of each side sampled to estimate them.
_PAIRS_PER_SALT_BUCKET = 1_000_000
_PAIR_SAMPLE_FRACTION = 0.02


def find_hot_keys(
    df: DataFrame, key_col: str, num_partitions: int | None = None
) -> HotKeys:
    """Find the keys that would skew a shuffle into ``num_partitions``, which defaults to the session setting.

    Frequencies are estimated from a sample of the key column. At most four keys per shuffle partition can be
    hot, which bounds what is collected to the driver. A missed key affects performance but not correctness.
    Small inputs are skipped without a scan.
    """
    if is_small(df):
        return {}
    keys_df = df.select(key_col)
    total_buckets = (
        num_partitions or get_shuffle_partitions(df)
    ) * _SALT_BUCKETS_PER_PARTITION
    fraction = min(
        1.0,
        max(
            1e-4,
            total_buckets
            * _SAMPLE_BYTES_PER_SALT_BUCKET
            / max(1, estimate_size_bytes(keys_df)),
        ),
    )
    # The rollup's grand total sorts first, followed by the per-key counts.
    counts = (
        keys_df.sample(fraction=fraction, seed=0)
        .rollup(key_col)
        .agg(grouping(key_col).alias("is_total"), F.count("*").alias("sightings"))
        .filter(col("sightings") >= _MIN_SAMPLE_OCCURRENCES)
        .orderBy(desc("is_total"), desc("sightings"))
        .limit(1 + total_buckets)
        .collect()
    )
    required_buckets = {
        row[key_col]: total_buckets * row.sightings / counts[0].sightings
        for row in counts[1:]
    }
    # Round up to powers of two so ``salt_bucket_count`` needs only a few branches, however many keys are hot.
    hot_keys = {
        value: 2 ** math.ceil(math.log2(count))
        for value, count in required_buckets.items()
        if count > 1
    }
    if hot_keys:
        _log.info(
            "%s has %d hot values, in up to %d slices each.",
            key_col,
            len(hot_keys),
            max(hot_keys.values()),
        )
    return hot_keys


def find_high_fanout_keys(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> tuple[HotKeys, HotKeys]:
    """Find the join keys with high fan-out, even if they are not hot on either side.

    Each key is assigned to the side with more rows for it, which is the side to salt. As in ``find_hot_keys``,
    only the top four keys per shuffle partition are collected.
    """
    total_buckets = get_shuffle_partitions(left_df) * _SALT_BUCKETS_PER_PARTITION
    is_left = col("side") == "left"
    sides = {"left": left_df.select(join_key), "right": right_df.select(join_key)}
    fanout_estimates = (
        union_with_label(sides, "side")
        .sample(fraction=_PAIR_SAMPLE_FRACTION, seed=0)
        .groupBy(join_key)
        .agg(count_if(is_left).alias("in_left"), count_if(~is_left).alias("in_right"))
        .withColumn(
            "needed",
            col("in_left")
            / _PAIR_SAMPLE_FRACTION**2
            / _PAIRS_PER_SALT_BUCKET
            * col("in_right"),
        )
        .filter(col(join_key).isNotNull() & (col("needed") > 1))
        .orderBy(desc("needed"))
        .limit(total_buckets)
        .collect()
    )
    left_hot_keys, right_hot_keys = {}, {}
    for row in fanout_estimates:
        hot_keys = left_hot_keys if row.in_left >= row.in_right else right_hot_keys
        hot_keys[row[join_key]] = 2 ** math.ceil(
            math.log2(min(row.needed, total_buckets))
        )
    return left_hot_keys, right_hot_keys


def most_slices(one: HotKeys, other: HotKeys) -> HotKeys:
    """Merge two hot key mappings, keeping the larger salt bucket count for each key."""
    return {value: max(one.get(value, 1), other.get(value, 1)) for value in one | other}


def is_hot_key(key_col: str, hot_keys: HotKeys) -> Column:
    """Return whether a row's key is in ``hot_keys``. The result is never null."""
    matches_non_null_key = col(key_col).isin(
        [value for value in hot_keys if value is not None]
    )
    return when(col(key_col).isNull(), None in hot_keys).otherwise(matches_non_null_key)


def salt_bucket_count(key_col: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""

    def filter_by_bucket_count(count: int) -> HotKeys:
        return {
            value: num_buckets
            for value, num_buckets in hot_keys.items()
            if num_buckets == count
        }

    branches = (
        when(is_hot_key(key_col, filter_by_bucket_count(count)), count)
        for count in sorted(set(hot_keys.values()))
    )
    return coalesce(*branches, lit(1))


def assign_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Assign each row a salt in the range [0, ``num_buckets``).

    The partition ID is added to the row hash, so even duplicate rows are spread across buckets. The salt does
    not depend on row order, so a task retried after executor loss assigns the same values.
    """
    return pmod(
        shiftright(xxhash64(*df.columns), 1) + spark_partition_id(), num_buckets
    ).cast("int")
