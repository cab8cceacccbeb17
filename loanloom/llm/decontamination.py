"""Find and remove passages in training documents that overlap with benchmark items.

The items are normalised and compiled into a generalised suffix automaton. Each task streams its documents'
words through it, so the corpus is never shuffled, and duplicates or frequent passages cannot cause data skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from loanloom.llm.arrays import segment_ids, find_run_boundaries
from loanloom.llm.batches import (
    unique_column_name,
    stage,
    text_or_empty,
    with_arrow_columns,
)
from loanloom.llm.suffix_automaton import Item, SuffixAutomaton
from loanloom.llm.words import (
    ALPHANUMERIC_LOWERED,
    SPANS_SCHEMA,
    remove_spans,
    split_words,
)
from loanloom.operators.frames import union_all

_UNKNOWN_TOKEN_ID = -1
_MATCHES_SCHEMA = (
    f"struct<hit_spans: {SPANS_SCHEMA}, item_ids: array<string>, longest_match: long>"
)


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds: an overlap must span at least ``words`` words or a ``coverage`` fraction of its item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "A match needs at least one word, and a coverage above 0 and up to 1."
            )

    def width(self, item_word_count: int) -> int:
        return min(
            self.words, math.ceil(Fraction(str(self.coverage)) * item_word_count)
        )


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    text_col: str = "text",
    automaton_bytes: int = 2 * 1024**2,
) -> DataFrame:
    """Annotate each document with its overlaps with the (``item_id``, ``text``) rows of ``benchmark_df``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Added columns:

    - ``n_words``: the number of words in the document.
    - ``n_hit`` and ``hit_spans``: the count and spans of words in passages that meet a threshold in ``limits``.
    - ``longest_match``: the word count of the longest such passage.
    - ``item_ids``: the matched item ids, as sorted distinct strings.
    - ``clean_text``: the text with the matched words removed.

    Each automaton is built from at most ``automaton_bytes`` of item text, which bounds the data collected and
    broadcast; the in-memory automaton is about 100x that size. A larger benchmark requires several passes over
    the documents, which materialize only their matches, never the text.

    Null or empty text has no words, and such an item matches nothing. An item with a null id still matches but
    is omitted from ``item_ids``. Duplicate items count once. Each document row, even a duplicate, yields one row.
    """
    shards = _split_benchmark(benchmark_df, automaton_bytes)
    first_shard = next(shards)
    texts_df = documents_df.select(col(text_col).alias("text"))
    shard_match_dfs = [
        stage(_match_distinct_texts(texts_df, shard, limits)) for shard in shards
    ]
    if shard_match_dfs:
        hash_col = unique_column_name(documents_df, "digest")
        matches_col = unique_column_name(documents_df, "matches")
        matches_df = stage(_merge_matches(union_all(shard_match_dfs))).toDF(
            hash_col, matches_col
        )
        result_df = documents_df.join(
            matches_df, _hash_text(text_col) == col(hash_col), "left"
        )
        result_df = _add_matches(
            result_df, first_shard, limits, text_col, col(matches_col)
        ).drop(hash_col, matches_col)
    else:
        result_df = _add_matches(documents_df, first_shard, limits, text_col)
    return result_df.withColumn("clean_text", coalesce("clean_text", text_col))


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_share: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Remove benchmark passages from the documents, preserving the input columns.

    A document is dropped if its fraction of matched words exceeds ``max_hit_share``, so 0 drops every
    contaminated document. Documents with no matches, including null and empty ones, are returned unchanged.
    """
    wrapped_df = documents_df.select(
        struct("*").alias("row"), col(text_col).alias("text")
    )
    return (
        find_overlaps(wrapped_df, benchmark_df, limits)
        .filter(col("n_hit") <= max_hit_share * col("n_words"))
        .select(col("row").withField(text_col, col("clean_text")).alias("row"))
        .select("row.*")
    )


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield benchmark items in shards of bounded size. Always yields at least one shard."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"),
        text_or_empty("text").cast("binary").alias("text"),
    )
    total_bytes = items_df.agg(F.sum(length("text"))).first()[0] or 0
    shard, shard_bytes = [], 0
    for item in items_df.repartition(1 + total_bytes // max_bytes).toLocalIterator():
        if shard and shard_bytes + len(item.text) > max_bytes:
            yield shard
            shard, shard_bytes = [], 0
        shard.append(item)
        shard_bytes += len(item.text)
    yield shard


def _hash_text(text_col: str) -> Column:
    return unhex(sha2(text_or_empty(text_col), 256))


def _match_distinct_texts(
    texts_df: DataFrame, shard: list[Row], limits: MatchLimits
) -> DataFrame:
    """Return the digest and matches of each distinct text that overlaps with a benchmark shard."""
    matched_df = _add_matches(texts_df, shard, limits, "text").filter(col("n_hit") > 0)
    return matched_df.select(
        _hash_text("text").alias("digest"), "hit_spans", "item_ids", "longest_match"
    ).distinct()


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Aggregate matches by digest. Each digest has at most one input row per shard."""
    array_cols = (
        flatten(collect_list(name)).alias(name) for name in ("hit_spans", "item_ids")
    )
    matches = struct(*array_cols, F.max("longest_match").alias("longest_match"))
    return matches_df.groupBy("digest").agg(matches.alias("matches"))


def _add_matches(
    df: DataFrame,
    shard: list[Row],
    limits: MatchLimits,
    text_col: str,
    prior_matches: Column | None = None,
) -> DataFrame:
    """Add match columns for one benchmark shard, merged with ``prior_matches`` from the other shards."""
    item_words = split_words(
        pa.array([row.text for row in shard], pa.binary()), ALPHANUMERIC_LOWERED
    )
    encoded = item_words.values.dictionary_encode()
    items = [
        Item(row.item_id, tokens.tolist(), limits.width(len(tokens)))
        for row, tokens in zip(
            shard, np.split(encoded.indices.to_numpy(), item_words.bounds[1:])
        )
        if len(tokens)
    ]
    min_words = min((item.width for item in items), default=1)
    broadcast = df.sparkSession.sparkContext.broadcast(
        (encoded.dictionary, *SuffixAutomaton.build(items))
    )

    def match_chunk(
        texts: pa.Array,
        prior_spans: pa.Array,
        prior_ids: pa.Array,
        prior_longest: pa.Array,
    ) -> tuple:
        vocabulary, *tables = broadcast.value
        automaton = SuffixAutomaton(*tables)
        spans = prior_spans.to_pylist()
        item_ids = prior_ids.to_pylist()
        longest = prior_longest.to_pylist()
        for row_idx, offset, tokens in _iter_vocabulary_runs(
            texts, vocabulary, min_words
        ):
            matches = automaton.scan(tokens, offset)
            spans[row_idx] += (
                {"start": start, "end": end} for start, end in matches.spans
            )
            item_ids[row_idx] += matches.names
            longest[row_idx] = max(longest[row_idx], matches.longest)
        cleaned = remove_spans(
            texts, pa.array(spans, prior_spans.type), ALPHANUMERIC_LOWERED
        )
        return *cleaned, [sorted(set(ids) - {None}) for ids in item_ids], longest

    schema = f"""
        n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, clean_text string, item_ids array<string>,
        longest_match long
    """
    defaults = {"hit_spans": array(), "item_ids": array(), "longest_match": lit(0)}
    prior_cols = (
        coalesce(lit(prior_matches).cast(_MATCHES_SCHEMA)[key], value)
        for key, value in defaults.items()
    )
    return with_arrow_columns(
        df, match_chunk, schema, text_or_empty(text_col), *prior_cols
    )


def _iter_vocabulary_runs(
    texts: pa.Array, vocabulary: pa.Array, min_words: int
) -> Iterator[tuple[int, int, list]]:
    """Yield (row index, word offset, token ids) for each run of at least ``min_words`` in-vocabulary words.

    An out-of-vocabulary word resets the automaton to its root, so no match can span one.
    """
    words = split_words(texts, ALPHANUMERIC_LOWERED)
    tokens = (
        pc.index_in(words.values, vocabulary).fill_null(_UNKNOWN_TOKEN_ID).to_numpy()
    )
    row_indices = segment_ids(words.counts)
    bounds = find_run_boundaries(tokens == _UNKNOWN_TOKEN_ID, row_indices)
    candidate_runs = np.flatnonzero(
        (np.diff(bounds) >= min_words) & (tokens[bounds[:-1]] != _UNKNOWN_TOKEN_ID)
    )
    for start, end in zip(
        bounds[candidate_runs].tolist(), bounds[candidate_runs + 1].tolist()
    ):
        yield row_indices[start], start - int(words.bounds[row_indices[start]]), tokens[
            start:end
        ].tolist()
