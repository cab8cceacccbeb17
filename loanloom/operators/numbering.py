"""Distributed global row numbering and ntile assignment.

``row_number`` and ``ntile`` over an unpartitioned window run in a single task. Here the data stays
distributed: only per-partition row counts are collected, and their cumulative sums serve as partition
offsets. The input is checkpointed first, so row numbers are stable across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    split,
    when,
)

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.selection import equals, find_positions, precedes
from loanloom.operators.sizing import estimate_size_bytes, get_shuffle_partitions
from loanloom.scratch import checkpoint

_PARTITION_COL = "_partition"
_OFFSET_COL = "_before"
_RANGE_PARTITION_BYTES = 16 * 1024**2


class NumberedRows(NamedTuple):
    """Numbered rows and the ``last`` row number assigned, which is ``start - 1`` for empty input."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column], start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers as ``output_col``, starting at ``start`` and following ``order_by``."""
    return number_checkpointed_rows(
        _sort_and_checkpoint(df, order_by), output_col, start
    )


def number_checkpointed_rows(
    df: DataFrame, output_col: str, start: int = 1
) -> NumberedRows:
    """Number rows in their current order, without a shuffle. ``df`` must be a checkpoint or a filter of one."""
    offsets = _compute_partition_offsets(df, lit(1))
    # The low 33 bits of this ID hold the row index within the partition.
    partition_row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    row_number = (
        _long_array_literal(offsets)[spark_partition_id()] + partition_row_index + start
    )
    return NumberedRows(
        df.withColumn(output_col, row_number), last=start + offsets[-1] - 1
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[Column], num_tiles: int, position: str, tile: str
) -> DataFrame:
    """Add ``position`` and ``tile`` columns, equivalent to ``row_number`` and ``ntile`` over ``order_by``."""
    numbered_df, row_count = number_rows(df, position, order_by)
    return numbered_df.withColumn(
        tile, _NtileLayout(row_count, num_tiles).tile_at(col(position) - 1)
    )


def with_weighted_ntile(
    df: DataFrame, order_by: Sequence[str], num_tiles: int, tile: str
) -> DataFrame:
    """Compute ``ntile`` for materialized rows weighted by ``copies``, without a full explode, sort or shuffle.

    ``order_by`` names numeric columns, ascending with nulls last. Rows with the same sort key must be
    identical. Only the tile boundary keys are computed, and every row is then compared with them. A key whose
    copies span a boundary produces one row per tile, weighted by the number of copies in that tile.
    """
    layout = _NtileLayout(df.agg(F.sum(COPIES_COLUMN)).first()[0] or 0, num_tiles)
    boundaries = find_positions(
        df,
        order_by,
        [pos for pos in layout.starts[1:] if pos < layout.rows],
        layout.rows,
    )
    boundary_offsets = (
        when(equals(order_by, boundary.key), boundary.start) for boundary in boundaries
    )
    df = df.withColumn(_OFFSET_COL, coalesce(*boundary_offsets, lit(None).cast("long")))
    start = col(_OFFSET_COL)
    end = col(_OFFSET_COL) + col(COPIES_COLUMN)
    tile_starts = _long_array_literal(layout.starts)

    boundary_flags = (
        (~precedes(order_by, boundary.key)).cast("int") for boundary in boundaries
    )
    interior_df = df.filter(start.isNull()).withColumn(
        tile, sum(boundary_flags, lit(1))
    )
    boundary_df = (
        collapse_duplicates(df.filter(start.isNotNull()))
        .withColumn(
            tile, explode(sequence(layout.tile_at(start), layout.tile_at(end - 1)))
        )
        .withColumn(
            COPIES_COLUMN,
            least(end, tile_starts[col(tile)])
            - greatest(start, tile_starts[col(tile) - 1]),
        )
    )
    return interior_df.unionByName(boundary_df).drop(_OFFSET_COL)


@dataclass(frozen=True)
class _NtileLayout:
    """A split of ``rows`` positions into ``tiles`` tiles. The first ``rows mod tiles`` get one extra row."""

    rows: int
    tiles: int

    def __post_init__(self) -> None:
        if self.tiles < 1:
            raise ValueError("There must be at least one tile.")

    @property
    def starts(self) -> list[int]:
        """The zero-based start offset of each tile, followed by the total row count."""
        base_size, remainder = divmod(self.rows, self.tiles)
        return [i * base_size + min(i, remainder) for i in range(self.tiles + 1)]

    def tile_at(self, row_offset: Column) -> Column:
        base_size, remainder = divmod(self.rows, self.tiles)
        large_tile_index = call_function("div", row_offset, lit(base_size + 1))
        small_tile_index = call_function(
            "div", row_offset - remainder, lit(max(base_size, 1))
        )
        return (greatest(large_tile_index, small_tile_index) + 1).cast("int")


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition, sort and checkpoint. The source partition ID breaks ties to spread out skewed keys.

    The partition count is explicit because AQE would coalesce partitions of highly compressible duplicate rows.
    """
    tagged_df = df.withColumn(_PARTITION_COL, spark_partition_id())
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _RANGE_PARTITION_BYTES,
    )
    partitioned_df = tagged_df.repartitionByRange(
        min(target_partitions, get_shuffle_partitions(df)), *order_by, _PARTITION_COL
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order_by, _PARTITION_COL).drop(
            _PARTITION_COL
        )
    )


def _compute_partition_offsets(df: DataFrame, weight: Column) -> list[int]:
    """Return the cumulative weight before each partition, followed by the total weight."""
    weights = dict(df.groupBy(spark_partition_id()).agg(F.sum(weight)).collect())
    return list(
        accumulate(
            (weights.get(i, 0) for i in range(max(weights, default=0) + 1)), initial=0
        )
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal whose values are sent to the JVM in one call, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
