import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.decontamination import MatchLimits, decontaminate, find_overlaps
from loanloom.llm.suffix_automaton import Item, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river flows through the oldest city of the northern plains, and why?"


def brute_force_contamination(tokens: list, items: list[Item]) -> tuple[set, set]:
    matched_positions, matched_ids = set(), set()
    for item_id, item_tokens, ngram_size in items:
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens) - ngram_size + 1):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids


def normalise_and_tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(max_examples=500)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 5)
        ),
        max_size=5,
    ),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_automaton_finds_all_matching_ngrams(item_specs, tokens):
    items = [
        Item(i, item_tokens, min(size, len(item_tokens)))
        for i, (item_tokens, size) in enumerate(item_specs)
    ]
    result = SuffixAutomaton.build(items).scan(tokens)
    assert (
        {i for span in result.spans for i in range(*span)},
        result.names,
    ) == brute_force_contamination(tokens, items)


@pytest.mark.parametrize(
    "limits, automaton_bytes", [(MatchLimits(4), 10_000), (MatchLimits(5, 0.7), 120)]
)
def test_single_and_multi_pass_overlaps_match_brute_force(
    spark, limits, automaton_bytes
):
    rng = random.Random(1)
    benchmark_rows = [
        (i, " ".join(prose(i, rng.randint(2, 12), 5))) for i in range(2, 14)
    ]
    benchmark_rows += [
        benchmark_rows[0],
        (2, "w0 W0-w0,w0"),
        (None, "É\u00a0ß"),
        (20, None),
        (21, "?!"),
    ]
    texts = [", ".join(prose(100 + i, 25, 6)).title() for i in range(40)]
    texts += [*EDGE_CASE_TEXTS, texts[0], " ".join(prose(0, 30_000, 7))]
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, benchmark_rows)
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark_df, limits, automaton_bytes=automaton_bytes
    )

    tokenised_items = [
        (item_id, normalise_and_tokenise(text)) for item_id, text in benchmark_rows
    ]
    items = [
        Item(item_id, tokens, limits.width(len(tokens)))
        for item_id, tokens in tokenised_items
        if tokens
    ]
    for row, text in zip(collect_sorted(overlaps_df), texts, strict=True):
        matched_positions, matched_ids = brute_force_contamination(
            normalise_and_tokenise(text), items
        )
        assert (row.n_words, row.n_hit) == (
            len(normalise_and_tokenise(text)),
            len(matched_positions),
        )
        assert row.item_ids == sorted(map(str, matched_ids - {None}))
        assert normalise_and_tokenise(row.clean_text) == [
            word
            for i, word in enumerate(normalise_and_tokenise(text))
            if i not in matched_positions
        ]


def test_removes_matched_passages_and_drops_heavily_contaminated_documents(spark):
    filler = "\n".join(prose(0, 30))
    df = documents(
        spark,
        [
            f"{filler} {QUESTION.upper()} The end.",
            f"Quiz: {QUESTION}",
            filler,
            None,
            "",
        ],
    )
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert [
        row.longest_match for row in collect_sorted(find_overlaps(df, benchmark_df))
    ] == [13, 13, 0, 0, 0]
    clean_rows = [(2, filler), (3, None), (4, "")]
    assert collect_rows(decontaminate(df, benchmark_df)) == [
        (0, f"{filler} The end."),
        *clean_rows,
    ]
    assert collect_rows(decontaminate(df, benchmark_df, max_hit_share=0)) == clean_rows


def test_handles_empty_inputs_and_preserves_extra_columns(spark):
    df = with_conflicting_columns(documents(spark, [QUESTION, "other"]))
    assert decontaminate(df, frame(spark, BENCHMARK_SCHEMA, [])).count() == 2
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    assert decontaminate(documents(spark, []), benchmark_df).count() == 0
    assert_conflicting_columns_preserved(find_overlaps(df, benchmark_df))
    assert_conflicting_columns_preserved(decontaminate(df, benchmark_df))


def test_chunked_benchmark_does_not_materialise_document_text(spark, as_if_large):
    benchmark_df = frame(
        spark,
        "item_id string, text string",
        [("x", "a b c"), ("y", "c d e"), ("z", "g h")],
    )
    df = with_conflicting_columns(
        documents(spark, ["a b c d e f g h"] * 2 + ["f", None])
    )
    overlaps_df = find_overlaps(
        df.withColumn("digest", df.doc_id), benchmark_df, automaton_bytes=5
    )
    actual = [
        (row.digest, row.n_hit, row.item_ids, row.clean_text)
        for row in collect_sorted(overlaps_df)
    ]
    expected_match = (7, ["x", "y", "z"], "f ")
    assert actual == [
        (0, *expected_match),
        (1, *expected_match),
        (2, 0, [], "f"),
        (3, 0, [], None),
    ]
    assert_conflicting_columns_preserved(overlaps_df)
    materialised_df = spark.read.parquet(*overlaps_df.inputFiles())
    assert (
        materialised_df.columns == ["digest", "matches"]
        and materialised_df.count() == 1
    )
