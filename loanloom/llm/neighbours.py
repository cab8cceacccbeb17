"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes its most likely buckets. Candidates
within a bucket are reranked by exact cosine similarity, and tasks emit only the top hits per query. Skewed
buckets are split into tiles. Neither the vectors nor the queries are broadcast. Buckets are searched one range
at a time, which limits shuffle files to a few copies of the input regardless of the table and probe counts.

The number of probes required depends on the data, so it is tuned against a brute-force search for a small
sample of the queries.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from loanloom.llm.arrays import concat_ranges, find_run_boundaries
from loanloom.llm.batches import rebatch_columns, map_groups, stage
from loanloom.llm.cross_polytope import CrossPolytopes
from loanloom.operators.frames import union_all
from loanloom.operators.ranking import top_k_per_group

_log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("bucket", "vector_slice", "query_slice")

_ROWS_PER_BATCH = 1024
_QUERIES_PER_BATCH = 32
_HITS_PER_BATCH = 500_000
# Well above the rounding difference between a matrix product of unit vectors and the reported cosines.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchPlan:
    """Index parameters and the target recall, which is measured on a sample of ``sample_queries`` queries.

    The bucket count is chosen to give about ``bucket_size`` vectors per bucket. A task holds about ``tile_size``
    vectors and as many queries from a bucket at a time. Each pass shuffles about ``copies_at_once`` times the
    total number of vectors and queries. Neither ``tile_size`` nor ``copies_at_once`` affects the result.
    """

    tables: int = 16
    bucket_size: int = 128
    tile_size: int = 1024
    recall: float = 0.97
    sample_queries: int = 200
    seed: int = 0
    copies_at_once: int = 4


class _Vectors(NamedTuple):
    """Double-precision vectors, each scaled by a power of two, which preserves cosine similarity."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimension: int) -> "_Vectors":
        lengths = batch["vector"].value_lengths().to_numpy()
        values = np.zeros((len(batch), dimension))
        values[np.arange(dimension) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def part(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(column[rows] for column in self))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    plan: SearchPlan = SearchPlan(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both inputs need an integer id column and a vector column. Vectors with the query's own id are excluded.
    A query gets fewer than ``k`` rows only if there are too few other ids. Ties are broken by ascending id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate ids are allowed in both inputs: each pair
    of ids is ranked once, by the highest cosine similarity found between their vectors.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    queries = stage(queries.distinct())
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.agg(F.count("*"), F.max(size("vector"))).first() for df in (vectors, queries)
    )
    dimension = max(vector_dim or 1, query_dim or 1)
    lsh = CrossPolytopes.draw(
        dimension,
        plan.tables,
        (num_vectors // plan.bucket_size).bit_length(),
        plan.seed,
    )
    index = stage(_add_lsh_buckets(vectors.distinct(), lsh, dimension))
    num_probes = _tune_probe_count(index, queries, lsh, dimension, k, plan)
    results = []
    while True:
        hashed_queries = stage(_add_lsh_buckets(queries, lsh, dimension, num_probes))
        passes = _split_bucket_ranges(
            lsh.buckets_per_table, num_vectors, num_queries, num_probes, plan
        )
        hits = stage(
            _rank_hits(
                _search(index, hashed_queries, passes, dimension, k, plan.tile_size), k
            )
        )
        if num_probes >= lsh.buckets_per_table:
            return union_all([*results, hits])
        completed_ids = hits.filter(col("rank") == k).select("query_id")
        results.append(hits.join(completed_ids, "query_id", "left_semi"))
        # An outlier query may have probed only empty buckets. Retry incomplete queries with more probes.
        queries = stage(queries.join(completed_ids.toDF("id"), "id", "left_anti"))
        num_queries = queries.count()
        if not num_queries:
            return union_all([*results[:-1], hits])
        num_probes *= 8


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_float32 = df.select(vector_column).dtypes[0][1] == "array<float>"
    values = col(vector_column).cast("array<float>" if is_float32 else "array<double>")

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid_vector = forall("vector", is_finite) & exists("vector", lambda x: x != 0)
    renamed = df.select(col(id_column).cast("long").alias("id"), values.alias("vector"))
    return renamed.filter(col("id").isNotNull() & is_valid_vector)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _add_lsh_buckets(
    df: DataFrame, lsh: CrossPolytopes, dimension: int, num_probes: int | None = None
) -> DataFrame:
    """Add a ``buckets`` column with each row's bucket per table, or its ``num_probes`` probes per table if set."""

    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            unit_vectors = _Vectors.of(chunk, dimension).units
            buckets = (
                lsh.probes(unit_vectors, num_probes)
                if num_probes
                else lsh.buckets(unit_vectors)
            )
            yield chunk.append_column(
                "buckets", pa.array(list(buckets.reshape(len(chunk), -1)))
            )

    return df.mapInArrow(
        add_buckets, f"id long, vector {dict(df.dtypes)['vector']}, buckets array<long>"
    )


def _tune_probe_count(
    index: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopes,
    dimension: int,
    k: int,
    plan: SearchPlan,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a query sample.

    One vector is sampled per query id. Only a neighbour's closest vector to that one counts towards recall.
    """
    deduplicated = top_k_per_group(
        queries, ["id"], [xxhash64("vector", lit(plan.seed))], 1
    )
    rows = (
        deduplicated.orderBy(xxhash64("id", lit(plan.seed)))
        .limit(plan.sample_queries)
        .collect()
    )
    if not rows:
        return 1
    sample = _Vectors.of(
        pa.RecordBatch.from_pylist([row.asDict() for row in sorted(rows)]), dimension
    )

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (_Vectors.of(chunk, dimension) for chunk in _split_batches(batches))
        return _keep_top_k_hits(
            (
                hits
                for chunk in chunks
                for hits in _find_top_k_candidates(sample, chunk, k)
            ),
            k,
        )

    def score_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            query_vectors = sample.units[
                np.searchsorted(sample.ids, chunk["query_id"].to_numpy())
            ]
            cosines = (query_vectors * _Vectors.of(chunk, dimension).units).sum(axis=1)
            yield chunk.select(["query_id", "id", "buckets"]).append_column(
                "score", pa.array(cosines)
            )

    exact = _rank_hits(
        index.select("id", "vector").mapInArrow(search_brute_force, _HITS_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    pairs = index.join(broadcast(exact), "id")
    scored = pairs.mapInArrow(
        score_pairs, "query_id long, id long, buckets array<long>, score double"
    )
    ground_truth = top_k_per_group(
        scored, ["query_id", "id"], [desc("score"), asc("buckets")], 1
    ).collect()
    if not ground_truth:
        return 1
    query_idx = np.searchsorted(sample.ids, [row.query_id for row in ground_truth])
    target_buckets = np.array([row.buckets for row in ground_truth])[:, :, None]
    max_probes = 16
    while True:
        is_hit = (
            lsh.probes(sample.units, max_probes)[query_idx] == target_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] >= min(plan.recall, 1):
            num_probes = 1 + int(np.argmax(recalls >= min(plan.recall, 1)))
            _log.info(
                "%d probes per table give the sample a recall of %.3f.",
                num_probes,
                recalls[num_probes - 1],
            )
            return num_probes
        max_probes *= 2


def _split_bucket_ranges(
    buckets_per_table: int,
    num_vectors: int,
    num_queries: int,
    num_probes: int,
    plan: SearchPlan,
) -> list[range]:
    """Split the buckets of all tables into equal ranges, sized so each pass stays within ``copies_at_once``."""
    num_buckets = plan.tables * buckets_per_table
    replication = (
        plan.tables
        * (num_vectors + num_queries * min(num_probes, buckets_per_table))
        / max(num_vectors + num_queries, 1)
    )
    num_passes = max(math.ceil(replication / plan.copies_at_once), 1)
    return [
        range(start, end)
        for start, end in pairwise(
            num_buckets * i // num_passes for i in range(num_passes + 1)
        )
    ]


def _search(
    index: DataFrame,
    queries: DataFrame,
    passes: Iterable[range],
    dimension: int,
    k: int,
    tile_size: int,
) -> DataFrame:
    """Return the top hits in all probed buckets. Each pass is materialised and frees its shuffle before the next."""
    is_query = col("is_query")
    combined = index.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    entries = combined.select(
        explode("buckets").alias("bucket"), "is_query", "id", "vector"
    )
    slice_counts = entries.groupBy("bucket").agg(
        ceil(count_if(~is_query) / tile_size).alias("vector_slices"),
        ceil(count_if(is_query) / tile_size).alias("query_slices"),
    )
    skewed_buckets = stage(
        slice_counts.filter(greatest("vector_slices", "query_slices") > 1)
    )

    def assign_slices(side: str, is_on_side: Column) -> Column:
        """Salt each row of ``side`` into one slice, and replicate the other side's rows to every slice."""
        count = coalesce(f"{side}_slices", lit(1))
        all_slices = when(count > 0, sequence(lit(0), count - 1))
        return explode(
            when(is_on_side, array(pmod(xxhash64("id", "vector"), count))).otherwise(
                all_slices
            )
        )

    def rerank(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search_tile(tile: pa.RecordBatch) -> Iterable[list[np.ndarray]]:
            query_mask = tile["is_query"].to_numpy(zero_copy_only=False)
            if query_mask.all() or not query_mask.any():
                return ()
            tile_vectors = _Vectors.of(tile, dimension)
            return _find_top_k_candidates(
                tile_vectors.part(query_mask), tile_vectors.part(~query_mask), k
            )

        return _keep_top_k_hits(
            (hits for tile in tiles for hits in search_tile(tile)), k
        )

    def build_tiles(buckets: range) -> DataFrame:
        return (
            entries.filter(col("bucket").between(buckets.start, buckets.stop - 1))
            .join(skewed_buckets, "bucket", "left")
            .withColumn("vector_slice", assign_slices("vector", ~is_query))
            .withColumn("query_slice", assign_slices("query", is_query))
            .drop("vector_slices", "query_slices")
        )

    return union_all(
        stage(map_groups(build_tiles(buckets), _TILE_KEYS, rerank, _HITS_SCHEMA))
        for buckets in passes
    )


def _find_top_k_candidates(
    queries: _Vectors, candidates: _Vectors, k: int
) -> Iterator[list[np.ndarray]]:
    """Yield each query's top candidates as arrays of query ids, vector ids and scores.

    Rounding in a matrix product depends on row position, so the product is only used to shortlist candidates.
    The reported cosines are recomputed per pair so that identical vectors tie exactly. An id with multiple
    vectors counts once towards ``k``.
    """
    candidates = candidates.part(np.argsort(candidates.ids))
    id_starts = find_run_boundaries(candidates.ids)[:-1]
    has_duplicate_ids = len(id_starts) < len(candidates.ids)
    unit_vectors = candidates.units.T
    effective_k = min(k, len(id_starts))
    for start in range(0, len(queries.ids), _QUERIES_PER_BATCH):
        batch = queries.part(slice(start, start + _QUERIES_PER_BATCH))
        approx_scores = np.where(
            batch.ids[:, None] == candidates.ids, -np.inf, batch.units @ unit_vectors
        )
        max_per_id = (
            np.maximum.reduceat(approx_scores, id_starts, axis=1)
            if has_duplicate_ids
            else approx_scores
        )
        cutoff = np.partition(max_per_id, -effective_k, axis=1)[:, [-effective_k]]
        query_idx, candidate_idx = np.nonzero(approx_scores > cutoff - _SCORE_TOLERANCE)
        dot_products = (batch.values[query_idx] * candidates.values[candidate_idx]).sum(
            axis=1
        )
        cosines = dot_products / (
            batch.norms[query_idx] * candidates.norms[candidate_idx]
        )
        yield [batch.ids[query_idx], candidates.ids[candidate_idx], cosines]


def _keep_top_k_hits(
    hit_batches: Iterable[list[np.ndarray]], k: int
) -> Iterator[pa.RecordBatch]:
    """Prune a task's hits to the top ``k`` ids per query in each batch, keeping each id's highest score."""
    for query_ids, vec_ids, scores in rebatch_columns(hit_batches, _HITS_PER_BATCH):
        order = np.lexsort((-scores, vec_ids, query_ids))
        order = order[find_run_boundaries(query_ids[order], vec_ids[order])[:-1]]
        order = order[np.lexsort((vec_ids[order], -scores[order], query_ids[order]))]
        bounds = find_run_boundaries(query_ids[order])
        top_idx = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        yield pa.record_batch(
            {
                "query_id": query_ids[top_idx],
                "vec_id": vec_ids[top_idx],
                "score": scores[top_idx],
            }
        )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    max_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_k_per_group(
        max_scores, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
