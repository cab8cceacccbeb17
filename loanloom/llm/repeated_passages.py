"""Remove every passage that occurs more than once in a corpus, using super-k-mer partitioning.

Each window of k words has a *minimiser*, the smallest hash among its short n-grams. Identical windows have
the same minimiser, so partitioning by minimiser puts them in the same bucket. Consecutive windows usually
share a minimiser and are shuffled as one packed string, a super-k-mer. This shuffles about three times the
text rather than k times. Within a bucket, sorting groups candidate duplicates, which are then compared word
by word, so hashes only determine partitioning and collisions cannot cause false matches.

Three measures limit skew from frequent text. Windows that repeat within a task's chunk are deduplicated
map-side and shuffled only once. Windows with a frequent minimiser are partitioned by their own hash. Each
bucket is processed in batches, carrying over only one occurrence of each window between them.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    octet_length,
    struct,
    substring,
    xxhash64,
)

from loanloom.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    reduce_sliding_windows,
    segment_ids,
    concat_ranges,
    find_run_boundaries,
    mix64,
)
from loanloom.llm.batches import (
    unique_column_name,
    stage,
    iter_text_chunks,
    text_or_empty,
    with_arrow_columns,
)
from loanloom.llm.words import (
    NON_BLANK,
    SPANS_SCHEMA,
    TokenizedTexts,
    remove_spans,
    split_words,
)
from loanloom.operators.sizing import get_shuffle_partitions

_MINIMISER_WORDS = 5

# Fraction of documents sampled to detect frequent minimisers, and the maximum number to broadcast.
_SAMPLE_FRACTION = 0.02
_MAX_FREQUENT_MINIMISERS = 1_000_000

# A bucket receives about three times bucket_bytes. It is read in batches of this multiple of bucket_bytes.
_SHARES_PER_PORTION = 4

# Size of the compression dictionary, and the number and size of the excerpts collected to train it.
_DICTIONARY_BYTES = 64 * 1024
_MAX_EXCERPTS = 4_000
_EXCERPT_BYTES = 1024


class _Codec(NamedTuple):
    """Compresses shuffle payloads with a dictionary shared by all tasks. This affects size, not results.

    Payloads shrink as the bucket count grows, down to a single super-k-mer that has too little redundancy
    to compress well without a dictionary.
    """

    dictionary: bytes = b""

    @classmethod
    def suited_to(cls, texts: DataFrame) -> "_Codec":
        excerpt = substring(col("text").cast("binary"), 1, _EXCERPT_BYTES)
        sample = (
            texts.sample(fraction=_SAMPLE_FRACTION, seed=0)
            .select(excerpt)
            .take(_MAX_EXCERPTS)
        )
        return cls.learned_from(b"".join(row[0] for row in sample))

    @classmethod
    def learned_from(cls, content: bytes) -> "_Codec":
        # The trainer crashes the process if its first samples are all empty, so use equal-sized samples.
        samples = [
            content[start : start + _EXCERPT_BYTES]
            for start in range(0, len(content), _EXCERPT_BYTES)
        ]
        try:
            return cls(
                zstandard.train_dictionary(
                    _DICTIONARY_BYTES, samples, k=200, d=8
                ).as_bytes()
            )
        except zstandard.ZstdError:
            # Not enough text to train a dictionary.
            return cls()

    def compressor(self) -> Callable[[bytes], bytes]:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress

    def decompressor(self) -> Callable[[bytes], bytes]:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress


class _Windows(NamedTuple):
    """All sliding windows over a set of text segments, each a whole document or a super-k-mer.

    For each segment, ``origins`` holds the document id, text hash and starting word offset in the document.
    For each window, the other arrays hold its segment index (``stretch``), starting word index, hash and
    the index of its first occurrence.
    """

    words: TokenizedTexts
    origins: np.ndarray
    width: int
    stretch: np.ndarray
    start: np.ndarray
    fingerprint: np.ndarray
    first: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        return self.first == np.arange(len(self.first))

    def runs(
        self, mask: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive selected windows with equal ``keys``."""
        indices = np.flatnonzero(mask)
        bounds = find_run_boundaries(
            indices - np.arange(len(indices)),
            *(key[indices] for key in (self.stretch, *keys)),
        )
        return indices[bounds[:-1]], indices[bounds[1:] - 1]

    def origins_of(self, indices: np.ndarray) -> np.ndarray:
        origins = self.origins[self.stretch[indices]]
        origins[:, 2] += self.start[indices] - self.words.bounds[self.stretch[indices]]
        return origins

    def packed(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        """Join the words of each run of windows into one byte string."""
        values = self.words.values.cast(pa.large_binary())
        all_words = pa.LargeListArray.from_arrays([0, len(values)], values)
        joined = pc.binary_join(all_words, pa.scalar(b" ", values.type))[0].as_py()
        offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1)
        starts = offsets[self.start[first_idx]]
        ends = offsets[self.start[last_idx] + self.width] - 1
        return [joined[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def repeats(self) -> pa.RecordBatch:
        """Return the spans covered by windows that occur more than once in these segments."""
        first_idx, last_idx = self.runs(np.bincount(self.first)[self.first] > 1)
        doc_id, text_hash, start = self.origins_of(first_idx).T
        end = start + last_idx - first_idx + self.width
        return pa.record_batch(
            {"doc_id": doc_id, "text_hash": text_hash, "start": start, "end": end}
        )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Duplicates within the same document count, and all occurrences are removed. Words are split on ASCII
    whitespace and compared without normalisation. Adds ``n_words``, ``n_removed``, ``removed_spans`` and
    ``kept_text``, which preserves the spacing between the remaining words. One bucket is used for every
    ``bucket_bytes`` of text; this doesn't affect the result.

    Null or empty text has no words, and text shorter than a window is unchanged. Every input row produces
    one output row and counts as an occurrence, even if its integer id is null or the row is a duplicate.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # The hash distinguishes texts that share an id, and the id prevents skew from copies of the same text.
    join_key = struct(
        coalesce(col(id_column).cast("long"), lit(0)).alias("doc_id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )
    texts = documents.select(
        join_key.alias("key"), text_or_empty(text_column).alias("text")
    ).select("key.*", "text")
    key_column = unique_column_name(documents, "key")
    spans_column = unique_column_name(documents, "spans")
    spans = (
        _find_repeated_spans(texts, window, bucket_bytes)
        .groupBy(struct("doc_id", "text_hash").alias(key_column))
        .agg(collect_set(struct("start", "end")).cast(SPANS_SCHEMA).alias(spans_column))
    )
    deduplicated = with_arrow_columns(
        documents.join(stage(spans), join_key == col(key_column), "left"),
        lambda chunk, chunk_spans: remove_spans(chunk, chunk_spans, NON_BLANK),
        f"n_words long, n_removed long, removed_spans {SPANS_SCHEMA}, kept_text string",
        text_or_empty(text_column),
        col(spans_column),
    )
    return deduplicated.withColumn(
        "kept_text", coalesce("kept_text", text_column)
    ).drop(key_column, spans_column)


def _find_repeated_spans(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(1 + total_bytes // bucket_bytes, get_shuffle_partitions(texts))
    frequent_minimisers = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_minimisers(texts, width, total_bytes / num_buckets)
    )
    codec = _Codec.suited_to(texts)

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows, minimisers in _document_windows(batches, width):
            partition_keys = np.where(
                np.isin(minimisers, frequent_minimisers.value),
                windows.fingerprint,
                minimisers,
            )
            yield _serialize_buckets(
                windows,
                (mix64(partition_keys) % np.uint64(num_buckets)).astype(np.int64),
                num_buckets,
                codec,
            )

    def find_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for _, bucket_records in groupby(records, itemgetter("bucket")):
            yield from _find_repeated_spans_in_bucket(
                bucket_records, width, _SHARES_PER_PORTION * bucket_bytes, codec
            )

    # Buckets are evenly sized, so round-robin assignment balances tasks better than hash partitioning.
    return (
        texts.mapInArrow(
            partition_windows,
            "bucket long, origins binary, words binary, settled binary",
        )
        .repartitionById(get_shuffle_partitions(texts), col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            find_duplicates, "doc_id long, text_hash long, start long, end long"
        )
    )


def _find_frequent_minimisers(
    texts: DataFrame, width: int, max_bytes: float
) -> np.ndarray:
    """Estimate which minimisers' super-k-mers exceed ``max_bytes``. Missing one doesn't affect results."""

    def compute_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, minimisers in _document_windows(batches, width):
            first_idx, last_idx = windows.runs(windows.is_first, minimisers)
            sizes = np.fromiter(map(len, windows.packed(first_idx, last_idx)), np.int64)
            yield pa.record_batch(
                {"minimiser": minimisers[first_idx].view(np.int64), "size": sizes}
            )

    frequent_minimisers = (
        texts.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .mapInArrow(compute_sizes, "minimiser long, size long")
        .groupBy("minimiser")
        .agg(F.sum("size").alias("size"), count("*").alias("sightings"))
        .filter((col("size") > _SAMPLE_FRACTION * max_bytes) & (col("sightings") > 1))
        .orderBy(desc("size"))
        .limit(_MAX_FREQUENT_MINIMISERS)
    )
    return np.array(
        [row.minimiser for row in frequent_minimisers.collect()], np.int64
    ).view(np.uint64)


def _document_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[_Windows, np.ndarray]]:
    """Yield the windows and their minimisers for each chunk of whole documents."""
    ngram_length = min(_MINIMISER_WORDS, width)
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_text_chunks(batch["text"])
    ):
        words = split_words(chunk["text"], NON_BLANK)
        codes, hashes = words.codes_and_hashes()
        origins = np.column_stack(
            [chunk["doc_id"], chunk["text_hash"], np.zeros(len(chunk), np.int64)]
        )
        windows = _build_sorted_windows(words, origins, width, codes, hashes)
        ngram_hashes = mix64(reduce_sliding_windows(hashes, ngram_length, chain_hashes))
        yield windows, reduce_sliding_windows(
            ngram_hashes, width - ngram_length + 1, np.minimum
        )[windows.start]


def _build_sorted_windows(
    words: TokenizedTexts,
    origins: np.ndarray,
    width: int,
    codes: np.ndarray,
    hashes: np.ndarray,
) -> _Windows:
    window_counts = np.maximum(words.counts - width + 1, 0)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    fingerprints = reduce_sliding_windows(hashes, width, chain_hashes)[starts]
    first_occurrences = find_first_occurrences(codes, starts, width, fingerprints)
    return _Windows(
        words,
        origins,
        width,
        segment_ids(window_counts),
        starts,
        fingerprints,
        first_occurrences,
    )


def find_first_occurrences(
    codes: np.ndarray, starts: np.ndarray, width: int, hashes: np.ndarray
) -> np.ndarray:
    """Return the index of the first occurrence of each window of ``codes``.

    Windows are sorted by hash and index, and each is compared with the first window in its hash group.
    Those that differ are hash collisions and are compared again in the next pass.
    """
    first_occurrences = np.arange(len(starts))
    index_bits = np.uint64(len(starts).bit_length())
    keys = np.sort(
        hashes >> index_bits << index_bits | first_occurrences.astype(np.uint64)
    )
    hash_groups = keys >> index_bits
    indices = (keys - (keys >> index_bits << index_bits)).astype(np.int64)
    while len(indices):
        bounds = find_run_boundaries(hash_groups)
        heads = np.repeat(indices[bounds[:-1]], np.diff(bounds))
        is_candidate = indices != heads
        hash_groups = hash_groups[is_candidate]
        indices = indices[is_candidate]
        heads = heads[is_candidate]
        candidate_starts = starts[indices]
        head_starts = starts[heads]
        differs = np.zeros(len(indices), bool)
        for offset in range(width):
            differs |= codes[offset:][candidate_starts] != codes[offset:][head_starts]
        first_occurrences[indices[~differs]] = heads[~differs]
        hash_groups = hash_groups[differs]
        indices = indices[differs]
    return first_occurrences


def _serialize_buckets(
    windows: _Windows, bucket_ids: np.ndarray, num_buckets: int, codec: _Codec
) -> pa.RecordBatch:
    """Serialize a chunk as one compressed super-k-mer record per bucket, plus one for map-side duplicates."""
    first_idx, last_idx = windows.runs(windows.is_first, bucket_ids)
    order = np.argsort(bucket_ids[first_idx])
    first_idx = first_idx[order]
    last_idx = last_idx[order]
    run_buckets = bucket_ids[first_idx]
    origins = windows.origins_of(first_idx)
    super_kmers = windows.packed(first_idx, last_idx)
    compress = codec.compressor()
    records = [
        (
            run_buckets[start],
            origins[start:end].tobytes(),
            compress(b"\n".join(super_kmers[start:end])),
            None,
        )
        for start, end in pairwise(find_run_boundaries(run_buckets))
    ]
    repeated_spans = np.column_stack(windows.repeats().columns)
    if len(repeated_spans):
        records.append(
            (
                sum(repeated_spans[0].tolist()) % num_buckets,
                None,
                None,
                repeated_spans.tobytes(),
            )
        )
    fields = {
        "bucket": pa.int64(),
        "origins": pa.binary(),
        "words": pa.binary(),
        "settled": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(fields)))


def _find_repeated_spans_in_bucket(
    records: Iterable[dict], width: int, batch_bytes: int, codec: _Codec
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one bucket's super-k-mers. A span may be emitted more than once."""
    decompress = codec.decompressor()
    super_kmers, origins, remaining_bytes = [], [], batch_bytes

    def build_buffered_windows() -> _Windows:
        words = split_words(pa.array(super_kmers, pa.large_binary()), NON_BLANK)
        codes = words.codes()
        hashes = mix64(np.arange(1, codes.max() + 2, dtype=np.uint64))[codes]
        return _build_sorted_windows(
            words, np.concatenate(origins), width, codes, hashes
        )

    for record in records:
        if record["settled"]:
            columns = np.frombuffer(record["settled"], np.int64).reshape(-1, 4).T
            yield pa.record_batch(
                list(columns), ["doc_id", "text_hash", "start", "end"]
            )
            continue
        if remaining_bytes <= 0:
            windows = build_buffered_windows()
            yield windows.repeats()
            first_idx, last_idx = windows.runs(windows.is_first)
            super_kmers, origins = windows.packed(first_idx, last_idx), [
                windows.origins_of(first_idx)
            ]
            remaining_bytes = max(batch_bytes, sum(map(len, super_kmers)))
        content = decompress(record["words"])
        super_kmers += content.split(b"\n")
        origins.append(np.frombuffer(record["origins"], np.int64).reshape(-1, 3))
        remaining_bytes -= len(content)
    if super_kmers:
        yield build_buffered_windows().repeats()
