"""Connected components of a graph with integer node ids.

Each iteration first contracts the edges within each partition, then attaches every node to the smallest
nearby node using the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Both steps are implemented as a min aggregation and a join, so a node's
neighbours are never collected into a list, regardless of its degree.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from loanloom.llm.batches import rebatch_columns, stage

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Given (``node``, ``root``) edges, return one row per node with the smallest id in its component.

    Component roots have no row of their own. Each iteration is materialized in the shared scratch directory.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            [column.to_numpy() for column in batch.columns] for batch in batches
        )
        return (
            _contract_to_stars(*endpoints)
            for endpoints in rebatch_columns(edge_batches, links_per_task)
        )

    while True:
        edges_df = stage(edges_df.select("node", "root"))
        num_partitions = 1 + edges_df.count() // links_per_task
        stars_df = stage(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        if _stars_are_disjoint(stars_df):
            return stars_df
        edges_df = _small_star(stage(_large_star(stars_df)))


def _contract_to_stars(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Replace a batch of edges with edges from each node to the smallest id in its local component."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    is_leaf = ids != ids[parent]
    return pa.record_batch({"node": ids[is_leaf], "root": ids[parent][is_leaf]})


def _stars_are_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no leaf appears in another edge, either as a leaf or as a root."""
    endpoints_df = stars_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("uses")
    )
    return degrees_df.filter((col("is_leaf") == 1) & (col("uses") > 1)).count() == 0


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the smallest ``root`` for each ``node``.

    The result is materialized because AQE cannot split a skewed key in a join directly on top of an aggregate.
    """
    return stage(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(_find_min_neighbours(edges_df), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("lowest").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
