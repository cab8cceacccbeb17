"""All names, numbers, addresses and keys in these tests are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.personal_data import find_personal_data, fit_span_model
from loanloom.llm.personal_patterns import find_certain_spans
from loanloom.llm.weak_supervision import fit_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"@.-+ (aé0", "a.b", "@c.d", "1.2", "255.", "256", "0000", "18 "]

MASKING_CASES = {
    "Write to jo.doe@mail.example.org today.": "Write to <EMAIL> today.",
    "😀 From 203.0.113.7 with 4111 1111 1111 1111": "😀 From <IP> with <CARD>",
    "Ring +1 (202) 555-0142.": "Ring <PHONE>.",
    "Contact jo [at] example [dot] com now": "Contact <EMAIL> now",
    "Call (202) 555-0142 or fax 030 555 0199": "Call <PHONE> or fax <PHONE>",
    "The client 2001:db8::8a2e:370:7334 left": "The client <IP> left",
    "My card 4111.1111.1111.1111 expired": "My card <CARD> expired",
    "SSN: 219-09-9999": "SSN: <NATIONAL_ID>",
    "Pay to IBAN DE89 3704 0044 0532 0130 00 please": "Pay to IBAN <IBAN> please",
    'token = "9f14a7029c8514dfe98aba92898d323168e199da"': 'token = "<SECRET>"',
    "Dear Maria Schneider, thank you": "Dear <NAME>, thank you",
    "They live at 221 Maple Street in town": "They live at <ADDRESS> in town",
}
TEXTS_WITHOUT_PII = [
    "The Pacific Ocean is deep. Peter Peter Peter",
    "Order 1234567890123456 left on 2024-03-15 at 12:30:45.",
    "See commit 9f14a7029c8514dfe98aba92898d323168e199da and version 300.1.2.3",
    "Licensed under the Apache License, Version 2.0. In 1999 Many People came. ISBN 978-3-16-148410-1",
]


def find_reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn_check(value: str) -> bool:
        weighted_digits = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(number - 9 * (number > 9) for number in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn_check(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_certain_spans_are_leftmost_matches_that_pass_validation(fragments):
    assert find_certain_spans("".join(fragments)) == find_reference_pii_spans(
        "".join(fragments)
    )


def test_estimates_labelling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    labels = rng.choice([-1, 1], 20_000)
    accuracies = np.array([0.97, 0.8, 0.7, 0.6])
    votes = labels[:, None] * np.where(rng.random((len(labels), 4)) < accuracies, 1, -1)
    votes[rng.random(votes.shape) < 0.3] = 0
    features = np.eye(2)[((labels > 0) ^ (rng.random(len(labels)) < 0.2)).astype(int)]
    model = fit_classifier(features[:10_000], votes[:10_000], np.ones(10_000))
    assert model.reliabilities == pytest.approx(accuracies, abs=0.08)
    model_correct = (model.probability(features, votes) > 0.5) == (labels > 0)
    majority_vote_correct = (votes.sum(axis=1) > 0) == (labels > 0)
    assert model_correct[10_000:].mean() > majority_vote_correct[10_000:].mean() + 0.04


def test_masks_pii_and_preserves_other_text(spark):
    long_text = "1" * 200_000 + " " + "a" * 200_000 + "@ a@b.example"
    texts = [*MASKING_CASES, *TEXTS_WITHOUT_PII, *EDGE_CASE_TEXTS, long_text]
    docs_df = documents(spark, texts)
    rows = collect_sorted(
        find_personal_data(docs_df.union(docs_df), fit_span_model(docs_df))
    )
    assert rows[0::2] == rows[1::2]
    expected = [
        *MASKING_CASES.values(),
        *TEXTS_WITHOUT_PII,
        *EDGE_CASE_TEXTS,
        long_text.replace("a@b.example", "<EMAIL>"),
    ]
    assert [row.masked_text for row in rows[0::2]] == expected
    for row in rows:
        certain_spans = [
            (span.kind, span.start, span.end)
            for span in row.personal_spans
            if span.certain
        ]
        assert len(row.text or "") > 1000 or sorted(certain_spans) == sorted(
            find_reference_pii_spans(row.text or "")
        )


def test_model_fitted_on_empty_corpus_uses_majority_vote(spark):
    empty_df = documents(spark, [])
    model = fit_span_model(empty_df)
    assert find_personal_data(empty_df, model).count() == 0
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, MASKING_CASES)), model
    )
    assert [row.masked_text for row in collect_sorted(result_df)] == list(
        MASKING_CASES.values()
    )
    assert_conflicting_columns_preserved(result_df)
