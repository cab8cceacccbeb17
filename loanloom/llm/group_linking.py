"""Find connected components within groups under a pairwise match predicate, without materializing the pairs.

Each group is partitioned into blocks that fit in a task. The first pass links members within each block and
replicates a few members to a second block, so a very large group of similar members becomes one component at
linear cost. The second pass makes the result exact: members outside their group's largest component (the core)
are compared with all other members, one tile (pair of blocks) at a time. Tasks skip pairs that are already
connected and emit only a spanning forest.

The second pass costs O(non-core members * group size), distributed across many tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from loanloom.llm.batches import rebatch_columns, map_groups, stage
from loanloom.llm.components import EDGE_SCHEMA, connected_components

# Takes a tile's rows and returns a function mapping (row index, candidate indices) to the candidates that match.
PairMatcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "low_block", "high_block")
_MEMBERS_PER_REPLICA = 8
_EDGES_PER_BATCH = 10_000


def link_within_groups(
    members_df: DataFrame, features_df: DataFrame, matcher: PairMatcher
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of all same-group pairs that ``matcher`` accepts.

    ``members_df`` has columns ``group``, ``node`` and ``load``, the fraction of a block that the node occupies.
    A node may belong to several groups. ``features_df`` has ``node`` and the columns that ``matcher`` reads.
    Both inputs are read several times, so they should be materialized.
    """
    group_sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks")
    )
    large_df = stage(group_sizes_df.filter(col("blocks") > 1))
    roots_df = connected_components(
        _link_tiles(
            _build_single_block_tiles(members_df, large_df), features_df, matcher
        )
    )
    if large_df.isEmpty():
        return roots_df
    labelled_df = (
        members_df.join(large_df, "group", "left_semi")
        .join(roots_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    second_pass_edges_df = _link_tiles(
        _build_block_pair_tiles(stage(labelled_df)), features_df, matcher
    )
    return connected_components(roots_df.unionByName(second_pass_edges_df))


def _hash_bucket(num_buckets: Column | int, salt: str) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), num_buckets)


def _build_single_block_tiles(members_df: DataFrame, large_df: DataFrame) -> DataFrame:
    blocks = coalesce("blocks", lit(1))
    primary = _hash_bucket(blocks, "home")
    replica = when(
        _hash_bucket(_MEMBERS_PER_REPLICA, "visitor") == 0,
        _hash_bucket(blocks, "visit"),
    ).otherwise(primary)
    return (
        members_df.join(large_df, "group", "left")
        .select(
            "group",
            "node",
            explode(array_distinct(array(primary, replica))).alias("block"),
        )
        .withColumns(
            {"root": col("node"), "low_block": col("block"), "high_block": col("block")}
        )
    )


def _build_block_pair_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core block with every block. Non-core blocks get the lower block ids."""
    component_loads_df = members_df.groupBy("group", "root").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups_df = (
        component_loads_df.groupBy("group")
        .agg(
            max_by("root", "load").alias("core"),
            ceil(F.max("load")).alias("core_blocks"),
            ceil(F.sum("load") - F.max("load")).alias("outer_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    num_outer = col("outer_blocks")
    num_core = col("core_blocks")
    is_core = col("root") == col("core")
    block_id = when(is_core, num_outer + _hash_bucket(num_core, "home")).otherwise(
        _hash_bucket(num_outer, "home")
    )
    paired_blocks = sequence(
        lit(0), when(is_core, num_outer).otherwise(num_outer + num_core) - 1
    )
    return (
        members_df.join(stage(disconnected_groups_df), "group")
        .select(
            "group",
            "node",
            "root",
            block_id.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _link_tiles(
    tiles_df: DataFrame, features_df: DataFrame, matcher: PairMatcher
) -> DataFrame:
    def link_partition(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = (_build_spanning_forest(tile, matcher) for tile in tiles)
        return (
            pa.record_batch(edges, ["node", "root"])
            for edges in rebatch_columns(forests, _EDGES_PER_BATCH)
        )

    return map_groups(
        tiles_df.join(features_df, "node"), _TILE_KEYS, link_partition, EDGE_SCHEMA
    )


def _build_spanning_forest(
    tile: pa.RecordBatch, matcher: PairMatcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges between existing components that connect all matching pairs in a tile's two blocks."""
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    block_ids = tile["block"].to_numpy()
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    high_indices = np.flatnonzero(block_ids == high_block)
    is_match = matcher(tile)
    for num_processed, row_idx in enumerate(np.flatnonzero(block_ids == low_block), 1):
        candidates = (
            high_indices[num_processed:] if low_block == high_block else high_indices
        )
        candidates = candidates[roots[candidates] != roots[row_idx]]
        matches = (
            candidates[is_match(row_idx, candidates)] if len(candidates) else candidates
        )
        if len(matches):
            roots_to_merge = roots[np.append(matches, row_idx)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    changed_roots, first_indices = np.unique(
        initial_roots[initial_roots != roots], return_index=True
    )
    return changed_roots, roots[initial_roots != roots][first_indices]
