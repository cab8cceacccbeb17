"""Detect and mask personal data (PII) using a span classifier trained with weak supervision.

Well-formed email addresses, IP addresses, card numbers and phone numbers are always reported. Less certain
matches are candidates on which regex, gazetteer and context labelers vote. The first pass counts feature and
vote combinations across the corpus. Expectation-maximisation then estimates labeler reliabilities and a
classifier per entity type from these counts, and a second pass applies the classifiers. No text is shuffled.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, make_valid_utf8

from loanloom.llm.batches import text_or_empty, with_arrow_columns
from loanloom.llm.personal_labelers import (
    FEATURE_LEVELS,
    NUM_FEATURES,
    KINDS,
    LABELERS,
    find_candidates,
)
from loanloom.llm.personal_patterns import Span, find_certain_spans
from loanloom.llm.weak_supervision import VoteClassifier, fit_classifier

# Maps each PII entity type to its classifier. Labeler reliabilities follow the order of ``LABELERS``.
SpanModel = Mapping[str, VoteClassifier]

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"


def fit_span_model(documents: DataFrame, text_column: str = "text") -> SpanModel:
    """Fit a classifier per entity type on all candidate spans, falling back to majority vote if there are none.

    Features and votes have low cardinality, so at most 83,000 counts per entity type are collected to the
    driver, regardless of corpus size.
    """

    def count_patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (value.as_py() for batch in batches for value in batch[0])
        counts = Counter(
            (candidate.span.kind, candidate.features + candidate.votes)
            for text in texts
            for candidate in find_candidates(text, find_certain_spans(text))
        )
        if counts:
            kinds, patterns = zip(*counts)
            yield pa.record_batch(
                {"kind": kinds, "pattern": patterns, "spans": list(counts.values())}
            )

    pattern_counts = (
        documents.select(make_valid_utf8(text_or_empty(text_column)))
        .mapInArrow(count_patterns, "kind string, pattern array<long>, spans long")
        .groupBy("kind", "pattern")
        .agg(F.sum("spans").alias("spans"))
        .collect()
    )

    def fit_kind(kind: str) -> VoteClassifier:
        rows = sorted(
            [*row.pattern, row.spans] for row in pattern_counts if row.kind == kind
        )
        matrix = np.array(rows, np.int64).reshape(-1, NUM_FEATURES + len(LABELERS) + 1)
        return fit_classifier(
            _one_hot(matrix[:, :NUM_FEATURES]),
            matrix[:, NUM_FEATURES:-1],
            matrix[:, -1],
        )

    return {kind: fit_kind(kind) for kind in KINDS}


def find_personal_data(
    documents: DataFrame,
    model: SpanModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``personal_spans``, sorted by start and kind, and ``masked_text``, with spans replaced by ``<KIND>``.

    Offsets are in code points and end-exclusive. Spans flagged ``certain`` come from regex matching and
    validation alone. The rest are candidates with a ``probability`` above ``threshold``, selected greedily
    by descending probability, skipping any that overlap an already selected span.

    Null or empty text has no spans and is left unchanged. Returns one row per input row, including duplicates.
    """

    def detect_and_mask(texts: pa.Array) -> tuple[list, list]:
        @cache
        def predict_proba(
            kind: str, features: tuple[int, ...], votes: tuple[int, ...]
        ) -> float:
            return (
                model[kind]
                .probability(_one_hot(np.array([features])), np.array([votes]))
                .item()
            )

        all_spans, masked_texts = [], []
        for text in texts.to_pylist():
            certain_spans = find_certain_spans(text)
            scores = {
                span: predict_proba(span.kind, *inputs)
                for span, *inputs in find_candidates(text, certain_spans)
            }
            predicted_spans = _resolve_overlaps(
                {span: p for span, p in scores.items() if p > threshold}
            )
            spans = sorted(
                certain_spans + predicted_spans,
                key=lambda span: (span.start, KINDS.index(span.kind)),
            )
            all_spans.append(
                [(*span, span not in scores, scores.get(span, 1.0)) for span in spans]
            )
            masked_texts.append(_mask_spans(text, spans) if spans else None)
        return all_spans, masked_texts

    schema = f"personal_spans {_SPANS_SCHEMA}, masked_text string"
    annotated = with_arrow_columns(
        documents, detect_and_mask, schema, make_valid_utf8(text_or_empty(text_column))
    )
    return annotated.withColumn("masked_text", coalesce("masked_text", text_column))


def _one_hot(features: np.ndarray) -> np.ndarray:
    return np.eye(FEATURE_LEVELS)[features].reshape(
        len(features), NUM_FEATURES * FEATURE_LEVELS
    )


def _resolve_overlaps(probabilities: Mapping[Span, float]) -> list[Span]:
    selected, covered_offsets = [], set()
    for span in sorted(probabilities, key=probabilities.get, reverse=True):
        if covered_offsets.isdisjoint(range(span.start, span.end)):
            covered_offsets.update(range(span.start, span.end))
            selected.append(span)
    return selected


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged under the first span's placeholder."""
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
