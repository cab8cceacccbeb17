import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanloom.llm.repeated_passages import (
    _Codec,
    _find_frequent_minimisers,
    find_first_occurrences,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    split_on_whitespace,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import fail_first_task_attempt, frame


def assert_equals_brute_force(result_df, texts: list, width: int) -> None:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    ngram_counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(split_on_whitespace(text))
    )
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        words = split_on_whitespace(row.text)
        removed_indices = {
            i + offset
            for i, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
            for offset in range(width)
        }
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_indices
        assert split_on_whitespace(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert removed_indices or row.kept_text == row.text


def test_hash_collisions_do_not_cause_false_matches():
    token_ids = np.array([1, 2, 1, 2, 1, 3, 1, 3])
    first_occurrences = find_first_occurrences(
        token_ids, np.arange(7), 2, np.zeros(7, np.uint64)
    )
    assert first_occurrences.tolist() == [0, 1, 0, 1, 4, 5, 4]


@pytest.mark.parametrize("width", [1, 7, 35])
def test_removes_repeats_within_and_across_documents(spark, width):
    passage = prose(1, 60)
    texts = [
        " ".join(prose(10 + i, i) + passage[: 30 + i] + prose(50 + i, 9))
        for i in range(12)
    ]
    texts += [apply_random_edits(prose(2, 400), i, 4) for i in range(4)] + [
        " ".join(prose(i, 300, 3)) for i in range(3)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n\t".join(passage),
        " ".join(passage).upper(),
        "x " * 36,
        "y " * 35,
    ]
    texts += [" ".join(prose(3, 40_000) + prose(3, 50))]
    result_df = remove_repeated_passages(
        documents(spark, texts, 5), width, bucket_bytes=300
    )
    assert_equals_brute_force(result_df, texts, width)


def test_handles_skew_from_shared_passage_and_task_retries(spark, as_if_large):
    texts = [
        " ".join(prose(i, 6, 3) + prose(-1, 14) + prose(5000 + i, 6))
        for i in range(1500)
    ]
    docs_df = documents(spark, texts, 4)
    assert (
        len(
            _find_frequent_minimisers(
                docs_df.withColumn("text_hash", col("doc_id")), 18, max_bytes=20_000
            )
        )
        > 0
    )
    result_df = remove_repeated_passages(
        fail_first_task_attempt(docs_df), 18, bucket_bytes=20_000
    )
    assert_equals_brute_force(result_df, texts, 18)


def test_shared_dictionary_improves_small_payload_compression_losslessly(spark):
    def generate_text(seed: int, length: int) -> str:
        return " ".join(
            f"{zlib.crc32(word.encode()):x}" for word in prose(seed, length, 300)
        )

    trained_codec = _Codec.suited_to(
        documents(spark, [generate_text(i, 100) for i in range(3_000)])
    )
    payload = generate_text(-5_000, 50).encode()
    compressed_sizes = []
    for codec in (_Codec(), trained_codec):
        compressed = codec.compressor()(payload)
        assert codec.decompressor()(compressed) == payload
        compressed_sizes.append(len(compressed))
    assert compressed_sizes[1] < 0.8 * compressed_sizes[0]


def test_handles_many_leading_empty_texts(spark):
    texts = [""] * 5_000 + [" ".join(prose(i // 2, 40)) for i in range(300)]
    docs_df = frame(spark, "doc_id long, text string", enumerate(texts))
    assert_equals_brute_force(remove_repeated_passages(docs_df), texts, 35)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "k l m n"),
        (None, "x a b c"),
        (None, "p q r"),
        (0, "p q"),
    ]
    result_df = remove_repeated_passages(
        frame(spark, "doc_id long, text string", rows).repartition(3), 3
    )
    assert_equals_brute_force(result_df, [text for _, text in rows], 3)


def test_empty_table_and_extra_columns(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    assert_conflicting_columns_preserved(remove_repeated_passages(docs_df))
