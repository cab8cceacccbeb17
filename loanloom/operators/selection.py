"""Exact order statistics: find the keys at a few sorted positions without sorting or shuffling the table.

A small sample provides pivot keys near each position. Counting the rows before each pivot then gives exact
bounds. About 4% of the rows remain as candidates, and the next iteration samples from those.

Rows are weighted by ``copies``, and ordered by numeric columns, ascending with nulls last.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, lit

from loanloom.functions.aggregates import COPIES_COLUMN, count_where
from loanloom.operators.sampling import is_sampled, sample_hash


class KeyPositionRange(NamedTuple):
    """The zero-based position range [``start``, ``end``) occupied by the rows with this ``key``."""

    key: tuple | None
    start: int
    end: int


def precedes(order: Sequence[str], key: tuple) -> Column:
    result = lit(False)
    for name, value in reversed(list(zip(order, key, strict=True))):
        is_less = col(name).isNotNull() & (
            lit(True) if value is None else col(name) < value
        )
        result = is_less | (col(name).eqNullSafe(value) & result)
    return result


def equals(order: Sequence[str], key: tuple) -> Column:
    return reduce(
        and_,
        (col(name).eqNullSafe(value) for name, value in zip(order, key, strict=True)),
    )


def find_positions(
    df: DataFrame,
    order: Sequence[str],
    positions: Sequence[int],
    total_weight: int,
    sample_size: int = 10_000,
) -> list[KeyPositionRange]:
    """Return the key range at each position. Positions must be below ``total_weight``. Scans ``df`` repeatedly."""
    key_ranges, resolved = [
        KeyPositionRange(None, 0, 0),
        KeyPositionRange(None, total_weight, total_weight),
    ], {}
    for attempt in count():
        resolved |= {
            pos: key_range
            for pos in positions
            for key_range in key_ranges
            if key_range.start <= pos < key_range.end
        }
        brackets = [
            _Bracket.around(pos, key_ranges) for pos in positions if pos not in resolved
        ]
        if not brackets:
            break
        candidates_df = df.filter(
            reduce(or_, (bracket.contains(order) for bracket in brackets))
        )
        # Sampling drops most rows in the scan. A few high-weight rows could all be missed, so the fraction grows.
        candidate_weight = sum(
            high.start - low.end for low, high in {bracket[1:] for bracket in brackets}
        )
        fraction = min(1.0, 2 ** (attempt + 1) * sample_size / candidate_weight)
        sampled_df = candidates_df.select(*order, COPIES_COLUMN).filter(
            is_sampled(order, fraction, attempt)
        )
        limited_df = sampled_df.orderBy(sample_hash(order, attempt)).limit(sample_size)
        sample = sorted(
            (_nulls_last_sort_key(row[:-1]), row) for row in limited_df.collect()
        )
        if fraction == 1 and len(sample) < sample_size:
            key_ranges += (
                key_range
                for bracket in brackets
                for key_range in bracket.all_marks(sample)
            )
        elif sample:
            key_ranges += _compute_position_ranges(
                df,
                order,
                {key for bracket in brackets for key in bracket.pivots(sample)},
            )
    return [resolved[pos] for pos in positions]


class _Bracket(NamedTuple):
    """The open interval between two key ranges that contains ``position``. A ``None`` key means unbounded."""

    position: int
    low: KeyPositionRange
    high: KeyPositionRange

    @classmethod
    def around(
        cls, position: int, key_ranges: Sequence[KeyPositionRange]
    ) -> "_Bracket":
        low = max(
            (bound for bound in key_ranges if bound.end <= position),
            key=lambda bound: bound.end,
        )
        high = min(
            (bound for bound in key_ranges if bound.start > position),
            key=lambda bound: bound.start,
        )
        return cls(position, low, high)

    def contains(self, order: Sequence[str]) -> Column:
        low, high = self.low.key, self.high.key
        is_above = ~precedes(order, low) & ~equals(order, low) if low else lit(True)
        return is_above & precedes(order, high) if high else is_above

    def pivots(self, sample: Sequence[tuple[tuple, Row]]) -> list[tuple]:
        """Return keys four standard errors either side of the estimate, plus the median as a bisection fallback."""
        bracket_rows = self._among(sample)
        expected_index = (
            len(bracket_rows)
            * (self.position - self.low.end)
            // (self.high.start - self.low.end)
        )
        margin = 2 * math.isqrt(len(bracket_rows))
        indices = (
            max(expected_index - margin, 0),
            min(expected_index + margin, len(bracket_rows) - 1),
            len(bracket_rows) // 2,
        )
        return [bracket_rows[index][:-1] for index in indices if bracket_rows]

    def all_marks(
        self, all_candidates: Sequence[tuple[tuple, Row]]
    ) -> Iterator[KeyPositionRange]:
        end = self.low.end
        for key, rows in groupby(self._among(all_candidates), lambda row: row[:-1]):
            start = end
            end = end + sum(row[-1] for row in rows)
            yield KeyPositionRange(key, start, end)

    def _among(self, sample: Sequence[tuple[tuple, Row]]) -> list[Row]:
        low, high = (
            bound.key and _nulls_last_sort_key(bound.key)
            for bound in (self.low, self.high)
        )
        return [
            row
            for key, row in sample
            if (not low or key > low) and (not high or key < high)
        ]


def _nulls_last_sort_key(key: tuple) -> tuple:
    return tuple((value is None, value) for value in key)


def _compute_position_ranges(
    df: DataFrame, order: Sequence[str], keys: Iterable[tuple]
) -> list[KeyPositionRange]:
    keys, predicates = list(keys), (precedes, equals)
    weights = (
        array(
            *(
                count_where(predicate(order, key), COPIES_COLUMN)
                for predicate in predicates
            )
        )
        for key in keys
    )
    return [
        KeyPositionRange(key, offset, offset + weight)
        for key, (offset, weight) in zip(keys, df.agg(*weights).first())
    ]
