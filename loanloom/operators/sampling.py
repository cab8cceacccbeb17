"""Deterministic hash-based sampling, independent of row order and partitioning.

Each row gets a hash of the seed, its values and its index among duplicate rows. The rows with the lowest
hashes are selected. Reruns and task retries therefore produce the same sample, which ``DataFrame.sample``
does not guarantee.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from loanloom.operators.copies import COPY_NO_COL, collapse_duplicates, explode_copies
from loanloom.scratch import checkpoint

DEFAULT_SEED = 42

_SAMPLE_HASH_COL = "_ticket"
_SAMPLE_HASH_BITS = 60
_BITS_PER_PASS = 10


def sample_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a uniform hash in [0, 2^60). Null flags are included because ``xxhash64`` skips nulls."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *hash_inputs), 64 - _SAMPLE_HASH_BITS
    )


def is_sampled(columns: Sequence[str], fraction: float, seed: int) -> Column:
    """Match each value of ``columns`` with probability ``fraction``. A larger fraction matches a superset."""
    return sample_hash(columns, seed) < int(
        _to_exact_fraction(fraction) * 2**_SAMPLE_HASH_BITS
    )


def sample_independently(
    rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row, or each copy of a weighted row, with probability ``fraction`` (Bernoulli sampling)."""
    return sample_copies(collapse_duplicates(rows), fraction, seed)


def sample_copies(
    distinct_rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample like ``sample_independently``, skipping the shuffle for weighted rows known to be distinct."""
    exploded_df = explode_copies(distinct_rows)
    return exploded_df.filter(is_sampled(exploded_df.columns, fraction, seed)).drop(
        COPY_NO_COL
    )


def sample_n(
    rows: DataFrame, key_cols: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a small sample of ``n`` rows, or all rows if there are fewer. ``key_cols`` must be a unique key."""
    return rows.orderBy(sample_hash(key_cols, seed), *key_cols).limit(n)


def sample_fraction(
    rows: DataFrame, fraction: float, seed: int = DEFAULT_SEED, sort_limit: int = 10_000
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows without replacement, rounding the count half to even.

    Avoids a global sort. Hashes are counted in 1,024 buckets to find the one containing the cutoff, and that
    bucket is subdivided until at most ``sort_limit`` candidate rows remain. Three passes are enough for
    10^13 rows.
    """
    exact_fraction = _to_exact_fraction(fraction)
    if exact_fraction == 1:
        return rows
    exploded_df = explode_copies(collapse_duplicates(rows))
    hashed_df = checkpoint(
        exploded_df.withColumn(_SAMPLE_HASH_COL, sample_hash(exploded_df.columns, seed))
    )
    cutoff = _find_hash_cutoff(hashed_df, exact_fraction, sort_limit)
    candidates_df = hashed_df.filter(cutoff.contains_ticket())
    cutoff_sample_df = checkpoint(
        candidates_df.orderBy(_SAMPLE_HASH_COL, *exploded_df.columns).limit(
            cutoff.winners
        )
    )
    return (
        hashed_df.filter(col(_SAMPLE_HASH_COL) < cutoff.low)
        .unionByName(cutoff_sample_df)
        .drop(_SAMPLE_HASH_COL, COPY_NO_COL)
    )


class _HashCutoff(NamedTuple):
    """The cutoff bucket of 2^``bits`` hashes. The sample is all rows below it plus ``winners`` rows within it."""

    low: int
    bits: int
    winners: int

    def contains_ticket(self) -> Column:
        return col(_SAMPLE_HASH_COL).between(self.low, self.low + 2**self.bits - 1)


def _find_hash_cutoff(
    hashed_df: DataFrame, fraction: Fraction, sort_limit: int
) -> _HashCutoff:
    cutoff, candidates_df = None, hashed_df
    for bits in range(_SAMPLE_HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        bucket_counts = sorted(
            candidates_df.groupBy(shiftright(_SAMPLE_HASH_COL, bits)).count().collect()
        )
        rows_needed = (
            cutoff.winners
            if cutoff
            else round(fraction * sum(count for _, count in bucket_counts))
        )
        if rows_needed == 0:
            return _HashCutoff(0, 0, 0)
        for bucket_id, count in bucket_counts:
            if count >= rows_needed:
                break
            rows_needed -= count
        cutoff = _HashCutoff(bucket_id << bits, bits, rows_needed)
        if count <= sort_limit:
            break
        candidates_df = hashed_df.filter(cutoff.contains_ticket())
    return cutoff


def _to_exact_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))
