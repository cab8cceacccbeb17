"""Near-duplicate detection on word shingles, using SetSketch and locality-sensitive hashing (LSH).

1. Sketch each document map-side, and collapse exact duplicates into one representative.
2. Assign representatives that match on a full band of registers to the same LSH bucket. Merge buckets with
   the same minimum id into a *candidate group*, so that a pair is compared once rather than once per band.
3. Within each candidate group, use the joint likelihood of two sketches to test whether their similarity may
   reach the threshold. The connected components of the passing pairs are the *candidate components*.
4. Within each candidate component, verify matches against the full shingle sets.

Texts are shuffled only in the last step. Neither pairs nor components are ever collected in one place.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from loanloom.llm.arrays import (
    Combine,
    lengths_to_offsets,
    chain_hashes,
    reduce_sliding_windows,
    segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from loanloom.llm.batches import (
    unique_column_name,
    stage,
    text_or_empty,
    with_arrow_columns,
)
from loanloom.llm.group_linking import link_within_groups
from loanloom.llm.set_sketch import REGISTER_DTYPE, JointEstimate, sketch
from loanloom.llm.words import NON_BLANK_LOWERED, split_words, to_utf8_bytes

_SKETCH_SCHEMA = "size long, registers binary"

# Discard a candidate pair when the likelihood ratio of the threshold to its best estimate falls below this.
_SKETCH_FALSE_NEGATIVE_RATE = 1e-8
# When sizing blocks, a document counts as one member per this many shingles.
_SHINGLES_PER_MEMBER = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH parameters for near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_words``-grams is at least ``threshold``.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** bands. With the defaults
    that is 5e-7 at 0.8 and 1e-10 at 0.85. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be at least 1, and the threshold above 0 and up to 1."
            )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_size: int = 512,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    The result has the document id, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single
    shingle of all its words. Each task compares two blocks of about ``block_size`` documents at a time, or
    fewer if they are long; this doesn't affect the result.

    Null or blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept and have a null component. Rows that share an integer id each yield an output row. They have the same
    component, except that an exact duplicate of a smaller id's text always gets that id's component.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("node"), text_or_empty(text).alias("text")
    )
    sketched_texts_df = with_arrow_columns(
        texts, partial(_compute_sketches, similarity), _SKETCH_SCHEMA, col("text")
    )
    sketches_df = stage(
        sketched_texts_df.withColumn("digest", unhex(sha2("text", 256))).drop("text")
    )
    valid_df = sketches_df.filter(col("node").isNotNull() & (col("size") > 0))
    unique_df = stage(
        valid_df.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("node", "size", "registers"))
        )
    )

    candidate_groups_df = stage(
        _build_candidate_groups(unique_df, similarity)
    ).withColumn("load", lit(1 / block_size))
    candidate_components_df = link_within_groups(
        candidate_groups_df,
        unique_df.drop("digest"),
        partial(_make_sketch_matcher, similarity),
    )
    candidate_texts_df = stage(
        _join_candidate_texts(candidate_components_df, unique_df, texts)
    )
    load = least(
        greatest(col("size") / _SHINGLES_PER_MEMBER, lit(1)) / block_size, lit(1)
    )
    roots_df = link_within_groups(
        candidate_texts_df.select("group", "node", load.alias("load")),
        candidate_texts_df.select("node", "text"),
        partial(_make_exact_matcher, similarity),
    )

    digest_roots_df = unique_df.join(roots_df, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    component_id = when(col("node").isNotNull(), coalesce("root", "node"))
    return sketches_df.join(stage(digest_roots_df), "digest", "left").select(
        col("node").alias(id_column),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each group of near duplicates, preserving all columns.

    Documents with no words or a null id are all kept. Rows with the same id and text are deduplicated. If an
    id has several texts and any of them belongs to a smaller id's group, all of its rows are dropped.

    Texts are sorted only if a retained id has multiple rows. Otherwise they are shuffled only if there are
    too many dropped ids for Spark to broadcast.
    """
    key_column = unique_column_name(documents, "loser")
    row_number_column = unique_column_name(documents, "copy_no")
    with_id_df = documents.filter(col(id_column).isNotNull())
    duplicate_ids_df = stage(
        find_near_duplicates(with_id_df, similarity, id_column, text)
        .groupBy(col(id_column).alias(key_column))
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    dropped_ids_df = duplicate_ids_df.filter(~col("kept")).select(key_column)
    deduplicated_df = with_id_df.join(
        dropped_ids_df, col(id_column) == col(key_column), "left_anti"
    )
    if not duplicate_ids_df.filter("kept").isEmpty():
        dedup_window = Window.partitionBy(id_column, xxhash64(text)).orderBy(id_column)
        numbered_df = deduplicated_df.withColumn(
            row_number_column, row_number().over(dedup_window)
        )
        deduplicated_df = numbered_df.filter(col(row_number_column) == 1).drop(
            row_number_column
        )
    return deduplicated_df.union(documents.filter(col(id_column).isNull()))


def _build_candidate_groups(
    unique_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (group, node) rows for shared LSH buckets, using each bucket's minimum id as group."""
    band_bytes = similarity.band_size * REGISTER_DTYPE.itemsize
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    bands_df = unique_df.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    node_buckets_df = bands_df.select(
        "node", xxhash64("band", band_values).alias("bucket")
    )
    buckets_df = node_buckets_df.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("members")
    )
    # Materialize the shared buckets into a plain join input so that AQE can split skewed keys.
    shared_buckets_df = stage(buckets_df.filter(col("members") > 1).drop("members"))
    return (
        node_buckets_df.join(shared_buckets_df, "bucket")
        .select("group", "node")
        .distinct()
    )


def _join_candidate_texts(
    components_df: DataFrame, unique_df: DataFrame, texts: DataFrame
) -> DataFrame:
    endpoints = explode(array("node", "root")).alias("node")
    members_df = components_df.select(col("root").alias("group"), endpoints).distinct()
    return (
        members_df.join(unique_df.select("node", "size"), "node")
        .join(texts, "node")
        .distinct()
    )


def _build_shingle_sets(
    word_ids: np.ndarray, word_counts: np.ndarray, width: int, combine: Combine
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, along with the shingle count per text.

    ``word_ids`` must be nonzero because 0 is used for padding.
    """
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(padded_offsets[-1], word_ids.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_ids
    window_counts = np.maximum(padded_counts - width + 1, 0)
    shingles = reduce_sliding_windows(padded, width, combine)[
        concat_ranges(padded_offsets[:-1], window_counts)
    ]
    for start, end in pairwise(lengths_to_offsets(window_counts).tolist()):
        shingles[start:end].sort()
    text_ids = segment_ids(window_counts)
    unique_indices = find_run_boundaries(shingles, text_ids)[:-1]
    return shingles[unique_indices], np.bincount(
        text_ids[unique_indices], minlength=len(word_counts)
    )


def _compute_sketches(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, list[bytes]]:
    words = split_words(texts, NON_BLANK_LOWERED)
    _, hashes = words.codes_and_hashes()
    shingles, sizes = _build_shingle_sets(
        hashes, words.counts, similarity.shingle_words, chain_hashes
    )
    return sizes, [
        row.tobytes()
        for row in sketch(shingles, sizes, similarity.bands * similarity.band_size)
    ]


def _make_sketch_matcher(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher for pairs that share a band and whose estimated similarity may reach the threshold."""
    sizes = tile["size"].to_numpy()
    registers = (
        to_utf8_bytes(tile["registers"])[0].view(REGISTER_DTYPE).reshape(len(tile), -1)
    )
    bands = registers.reshape(len(tile), similarity.bands, -1).transpose(2, 0, 1).copy()

    def match_pairs(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_match = (bands[:, other_rows] == bands[:, [row]]).all(axis=0).any(axis=1)
        if is_match.any():
            candidates = other_rows[is_match]
            estimate = JointEstimate(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            is_match[np.flatnonzero(is_match)] = estimate.may_reach(
                similarity.threshold, _SKETCH_FALSE_NEGATIVE_RATE
            )
        return is_match

    return match_pairs


def _make_exact_matcher(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher for pairs whose Jaccard similarity is at least the threshold.

    Shingles are dictionary-encoded rather than hashed, so the comparison is exact.
    """

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    words = split_words(tile["text"], NON_BLANK_LOWERED)
    shingles, sizes = _build_shingle_sets(
        words.codes() + 1, words.counts, similarity.shingle_words, encode_pairs
    )
    shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    is_in_row = np.zeros(shingles.max(initial=0) + 1, bool)
    threshold = Fraction(similarity.threshold).limit_denominator()

    def match_pairs(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_in_row[shingle_sets[row]] = True
        hits = np.flatnonzero(
            is_in_row.take(
                np.concatenate([shingle_sets[other] for other in other_rows.tolist()])
            )
        )
        is_in_row[shingle_sets[row]] = False
        intersection = np.diff(
            np.searchsorted(hits, lengths_to_offsets(sizes[other_rows]))
        )
        union = sizes[row] + sizes[other_rows] - intersection
        return (intersection > 0) & (
            threshold.denominator * intersection >= threshold.numerator * union
        )

    return match_pairs
