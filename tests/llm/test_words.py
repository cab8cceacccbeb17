import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanloom.llm.arrays import reduce_sliding_windows
from loanloom.llm.batches import map_groups
from loanloom.llm.words import (
    ALPHANUMERIC_LOWERED,
    NON_BLANK,
    remove_spans,
    split_words,
)
from tests import support
from tests.llm.corpus import ascii_lower, split_on_whitespace

texts = st.lists(
    st.text("aB7 \t\n\x0b\x1c\x85\u00a0é.\x00😀", max_size=12), min_size=1, max_size=6
)
SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def to_word_lists(words) -> list[list[str]]:
    return [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@settings(max_examples=200)
@given(texts)
def test_split_words_matches_reference_patterns(batch):
    sliced = pa.array(["left out", *batch])[1:]
    assert to_word_lists(split_words(sliced, NON_BLANK)) == [
        split_on_whitespace(text) for text in batch
    ]
    assert to_word_lists(split_words(sliced, ALPHANUMERIC_LOWERED)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in batch
    ]


@settings(max_examples=200)
@given(texts, st.randoms())
def test_remove_spans_drops_exactly_the_covered_words(batch, rng):
    word_lists = [split_on_whitespace(text) for text in batch]
    spans = [
        [tuple(sorted(rng.sample(range(len(words) + 1), 2))) for _ in words[::2]]
        for words in word_lists
    ]
    result = remove_spans(
        pa.array(batch),
        pa.array([doc_spans or None for doc_spans in spans], SPAN_LIST_TYPE),
        NON_BLANK,
    )
    for i, words in enumerate(word_lists):
        expected_words = [
            word
            for position, word in enumerate(words)
            if not any(start <= position < end for start, end in spans[i])
        ]
        remaining_text = result.rest[i].as_py()
        assert (result.n_words[i], result.n_cut[i]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert (
            remaining_text is None
            if expected_words == words
            else split_on_whitespace(remaining_text) == expected_words
        )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_reduce_sliding_windows_returns_minimum_per_window(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        reduce_sliding_windows(np.array(values), width, np.minimum).tolist() == expected
    )


def test_map_groups_reassembles_groups_spanning_multiple_batches(spark):
    def compute_group_sizes(groups):
        return (pa.record_batch({"size": [len(group)]}) for group in groups)

    df = spark.range(100).select((col("id") % 4).alias("key"))
    with support.settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64"}):
        assert (
            support.collect_rows(
                map_groups(df, ["key"], compute_group_sizes, "size long")
            )
            == [(25,)] * 4
        )
