"""Equi-joins on an id column, optimized for inputs of very different sizes and for skewed keys.

When the data fits the broadcast threshold, these are plain joins. A side that fits only when compressed
is shuffled like a large one. Above the threshold, two optimizations can apply:

* Prefiltering: a table that is far larger than the other side, such as a stored table joined to one batch,
  is filtered to that side's keys during the scan. Spark cannot broadcast the outer side of a join, and
  would otherwise shuffle the whole table. The key range is also pushed down to skip row groups outside it.
* Salting: the rows of each hot key are split across salt buckets, the matching rows are replicated to every
  bucket, and the join runs on key and salt. Adaptive query execution has its own skew handling, but it
  doesn't apply next to an aggregate, within a chain of joins or on the right side of a left join, which is
  where star schema joins occur.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, sequence, when

from loanloom.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    is_small,
    detect_oversized_broadcasts,
)
from loanloom.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot_key,
    most_slices,
    find_high_fanout_keys,
    assign_salt,
    salt_bucket_count,
)

_SALT_COL = "_slice"
_MATCHED_COL = "_matched"
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

_ID_BYTES = 8
# Counting keys for a prefilter is worthwhile once a table exceeds this multiple of the other side's size.
_MIN_SIZE_RATIO = 8
# Skip the count if the distinct keys could only be broadcast by averaging more rows per key than this.
_MAX_EXPECTED_ROWS_PER_KEY = 100


def lookup_join(
    rows: DataFrame,
    key: str,
    *lookups: DataFrame,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each of ``lookups`` in order. Each lookup should have only a few rows per key.

    ``rows`` is shuffled at most once, regardless of the number of lookups. If it is expensive to compute,
    pass its upstream DataFrame as ``keys_from`` to be scanned for keys instead. That DataFrame must contain
    every key in ``rows``.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {_LOOKUP_JOIN_TYPES}, not {how!r}.")
    lookups, all_broadcastable = _apply_join_hints(lookups)
    if all_broadcastable:
        return _join_all(rows, lookups, [key], how)

    key_source_df = rows if keys_from is None else keys_from
    lookups, hot_keys = _prefilter_all_by_keys(
        lookups, key, key_source_df
    ), find_hot_keys(key_source_df, key)
    if how == "inner":
        # Spark may broadcast either side of an inner join.
        rows = with_join_hint(rows)
    if not hot_keys:
        return _join_all(rows, lookups, [key], how)
    replicated_lookups = [
        _with_salt(lookup, key, hot_keys, cut={}) for lookup in lookups
    ]
    return _join_all(
        _with_salt(rows, key, hot_keys, cut=hot_keys),
        replicated_lookups,
        [key, _SALT_COL],
        how,
    ).drop(_SALT_COL)


def star_join(
    rows: DataFrame,
    key: str,
    lookups: Sequence[DataFrame],
    details_df: DataFrame,
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookups`` and to ``details_df``, which may have any number of rows per key.

    ``keys_from`` can supply two cheaper DataFrames with exactly the keys of ``rows`` and of ``details_df``.
    """
    right_dfs, all_broadcastable = _apply_join_hints(
        [*lookups, details_df.filter(col(key).isNotNull())]
    )
    if all_broadcastable:
        return _join_all(rows, right_dfs, [key], "left")

    left_keys_df, detail_keys_df = keys_from or (rows, details_df)
    frequent_keys = find_hot_keys(left_keys_df, key), find_hot_keys(
        detail_keys_df.dropna(subset=key), key
    )
    left_hot_keys, detail_hot_keys = map(
        most_slices,
        frequent_keys,
        find_high_fanout_keys(left_keys_df, detail_keys_df, key),
    )
    *lookups, details_df = _prefilter_all_by_keys(right_dfs, key, left_keys_df)
    hot_keys = most_slices(left_hot_keys, detail_hot_keys)
    if not hot_keys:
        return _join_all(rows, [*lookups, details_df], [key], "left")

    # For keys that are hot in the details, the roles swap: the details are salted and the left rows replicated.
    left_salted_keys = {
        value: count
        for value, count in hot_keys.items()
        if value not in detail_hot_keys
    }
    right_dfs = [
        *(_with_salt(lookup, key, hot_keys, cut={}) for lookup in lookups),
        _with_salt(details_df, key, hot_keys, cut=detail_hot_keys).withColumn(
            _MATCHED_COL, lit(True)
        ),
    ]
    joined_df = _join_all(
        _with_salt(rows, key, hot_keys, cut=left_salted_keys),
        right_dfs,
        [key, _SALT_COL],
        "left",
    )
    # These keys are known to have details, so drop replicas that hit an empty bucket: they aren't unmatched rows.
    return joined_df.filter(
        ~is_hot_key(key, detail_hot_keys) | col(_MATCHED_COL).isNotNull()
    ).drop(_SALT_COL, _MATCHED_COL)


def prefilter_by_keys(df: DataFrame, key: str, to: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys present in ``to`` if that is cheap; otherwise return it unchanged.

    Filtering is cheap if a count of the distinct keys shows that they fit the session's broadcast threshold.
    """
    return _prefilter_all_by_keys([df], key, to)[0]


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` if it appears broadcastable but is actually too large."""
    (df,), _ = _apply_join_hints([df])
    return df


def _apply_join_hints(dfs: Sequence[DataFrame]) -> tuple[list[DataFrame], bool]:
    """Return the DataFrames hinted as in ``with_join_hint``, and whether all of them can be broadcast."""
    oversized_flags = detect_oversized_broadcasts(dfs)
    hinted_dfs = [
        rows.hint("merge") if is_oversized else rows
        for rows, is_oversized in zip(dfs, oversized_flags, strict=True)
    ]
    return hinted_dfs, not any(oversized_flags) and all(map(is_small, dfs))


def _prefilter_all_by_keys(
    dfs: Sequence[DataFrame], key: str, to: DataFrame
) -> Sequence[DataFrame]:
    key_bytes = estimate_size_bytes(to.select(key))
    if key_bytes > _MAX_EXPECTED_ROWS_PER_KEY * get_broadcast_threshold(to):
        return dfs

    def should_prefilter(df: DataFrame) -> bool:
        return (
            not is_small(df)
            and estimate_size_bytes(df.select(key)) > _MIN_SIZE_RATIO * key_bytes
        )

    prefilter_flags = list(map(should_prefilter, dfs))
    if not any(prefilter_flags):
        return dfs
    keys_df = to.select(key).distinct()
    key_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    if key_count * _ID_BYTES > get_broadcast_threshold(keys_df):
        return dfs

    def prefilter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(col(key).between(min_key, max_key))
        return in_range_df.join(broadcast(keys_df), key, "left_semi").select(
            *df.columns
        )

    return [
        prefilter(df) if needs_prefilter else df
        for df, needs_prefilter in zip(dfs, prefilter_flags, strict=True)
    ]


def _with_salt(rows: DataFrame, key: str, hot_keys: HotKeys, cut: HotKeys) -> DataFrame:
    """Assign one salt bucket to each row whose key is in ``cut``; replicate other rows to all their key's buckets."""
    num_buckets = salt_bucket_count(key, hot_keys)
    salted_df = rows.withColumn(_SALT_COL, assign_salt(rows, num_buckets))
    all_salts = sequence(lit(0), num_buckets - 1)
    if cut.keys() == hot_keys.keys():
        return salted_df
    if not cut:
        # ``assign_salt`` blocks predicate pushdown, so skip it for a side that is only replicated.
        return rows.withColumn(_SALT_COL, explode(all_salts))
    salts = when(is_hot_key(key, cut), array(_SALT_COL)).otherwise(all_salts)
    return salted_df.withColumn(_SALT_COL, explode(salts))


def _join_all(
    rows: DataFrame, right_dfs: Sequence[DataFrame], on: list[str], how: str
) -> DataFrame:
    return reduce(lambda acc, right_df: acc.join(right_df, on, how), right_dfs, rows)
