"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. At inference, each full text is split into
fixed-length windows whose probabilities are averaged, weighted by letter count. No text is shuffled.

A softmax always favours some language, so the score is penalized for letters in scripts that no trained
language uses. This keeps a Greek text, for example, from being accepted as English.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.batches import text_or_empty, with_arrow_columns
from loanloom.llm.byte_network import MAX_FILTER_WIDTH, ByteNetwork
from loanloom.llm.words import NON_BLANK_LOWERED, SPACE
from loanloom.operators.frames import create_literal_df

UNDETERMINED = "und"

# Windows overlap just enough for the filters to cover every position once.
_STRIDE = 128
_PADDING = b" " * (MAX_FILTER_WIDTH - 1)
_WINDOW_BYTES = _STRIDE + len(_PADDING)
_EXCERPT_BYTES = 2048
_BATCH_SIZE = 64
_MIN_TRAINING_TEXT_LENGTH = 8

# UTF-8 lead bytes of lowercase letters, by script or group of scripts.
_SCRIPTS = {
    "Latin": [*range(ord("a"), ord("z") + 1), *range(0xC3, 0xCA)],
    "Greek": range(0xCE, 0xD0),
    "Cyrillic": range(0xD0, 0xD4),
    "Armenian and Hebrew": range(0xD4, 0xD8),
    "Arabic": range(0xD8, 0xDC),
    "Indic and Thai": [0xE0],
    "Georgian, Ethiopic and Khmer": [0xE1],
    "Chinese and Japanese": range(0xE3, 0xEA),
    "Korean": range(0xEA, 0xEE),
}
# A language is considered to use a script if more than this fraction of its letters belong to it.
_MIN_SCRIPT_SHARE = 0.02
_FAMILIAR, _FOREIGN = 1, 2


class LanguageModel(NamedTuple):
    """A trained language classifier.

    ``letter_kinds`` maps the lead byte of a letter to ``_FAMILIAR`` if a trained language uses its script
    and to ``_FOREIGN`` otherwise. All other bytes map to 0.
    """

    languages: Sequence[str]
    network: ByteNetwork
    letter_kinds: bytes


def fit_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_documents: int = 8_000,
    filters_per_width: int = 12,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on 2 KB excerpts from at most ``max_documents`` distinct texts, balanced by language.

    Rows with no label or no letters are ignored, and duplicates count once. Sampling is hash-based, so the
    model doesn't depend on partitioning. Use more filters and steps when training on many languages.
    """
    labelled_df = documents.select(
        col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    )
    sample = _sample_by_language(
        labelled_df.filter(col("label").isNotNull() & _has_letter("text")),
        max_documents,
        seed,
    )
    languages = sorted({row.label for row in sample})
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(len(languages), filters_per_width, rng)
    corpora = [
        b" ".join(row.excerpt for row in sample if row.label == language)
        for language in languages
    ]
    if len(languages) > 1:
        network.train(_iter_training_batches(corpora, rng), steps)
    return LanguageModel(languages, network, _build_letter_kinds(corpora))


def predict_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its ``score``.

    The score is the predicted probability times the fraction of letters in scripts known from training.
    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties are broken by language name. Each input row, including duplicates, yields one output row.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )

    def predict_batch(
        texts: pa.Array, has_letter: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        windows, offsets = _build_windows(texts)
        chunks = windows[:, :_STRIDE]
        letter_counts = np.count_nonzero(
            (chunks >= ord("a")) & (chunks <= ord("z")) | (chunks > 127), axis=1
        )
        totals = np.add.reduceat(
            model.network.probabilities(windows) * letter_counts[:, None], offsets[:-1]
        )
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        scores = np.divide(
            totals.max(axis=1),
            totals.sum(axis=1),
            out=np.zeros(len(texts)),
            where=is_valid,
        )
        foreign_ratio = _foreign_letter_ratio(chunks, offsets, model.letter_kinds)
        labels = pa.array([UNDETERMINED, *model.languages])
        return labels.take(np.where(is_valid, 1 + totals.argmax(axis=1), 0)), scores * (
            1 - foreign_ratio
        )

    schema = "lang_pred string, score double"
    return with_arrow_columns(
        documents, predict_batch, schema, text_or_empty(text), _has_letter(text)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text: str = "text",
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Columns are unchanged.
    """
    wrapped_df = documents.select(struct("*").alias("row"), col(text).alias("text"))
    is_target_language = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = (col("score") > 0) & (col("score") >= min_score)
    return (
        predict_language(wrapped_df, model)
        .filter(is_target_language & is_confident)
        .select("row.*")
    )


def _has_letter(text: str) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


def _build_letter_kinds(corpora: Sequence[bytes]) -> bytes:
    kinds = np.zeros(256, np.uint8)
    kinds[np.concatenate(list(_SCRIPTS.values()))] = _FOREIGN
    for corpus in corpora:
        byte_counts = np.bincount(
            np.frombuffer(corpus.lower(), np.uint8), minlength=len(kinds)
        )
        for lead_bytes in _SCRIPTS.values():
            if (
                byte_counts[lead_bytes].sum()
                > _MIN_SCRIPT_SHARE * byte_counts[kinds > 0].sum()
            ):
                kinds[lead_bytes] = _FAMILIAR
    return kinds.tobytes()


def _foreign_letter_ratio(
    windows: np.ndarray, offsets: np.ndarray, letter_kinds: bytes
) -> np.ndarray:
    kinds = np.frombuffer(windows.tobytes().translate(letter_kinds), np.uint8).reshape(
        windows.shape
    )
    foreign_counts, letter_counts = (
        np.add.reduceat(np.count_nonzero(mask, axis=1), offsets[:-1])
        for mask in (kinds == _FOREIGN, kinds)
    )
    return foreign_counts / np.maximum(letter_counts, 1)


def _sample_by_language(
    labelled_df: DataFrame, max_documents: int, seed: int
) -> list[Row]:
    """Collect a sample of excerpts, stratified by language.

    ``place`` is a text's expected rank within its language, so taking the lowest values balances the sample.
    """
    hashed_df = labelled_df.withColumn(
        "hash", shiftrightunsigned(xxhash64("text", lit(seed)), 1)
    )
    counts_df = hashed_df.groupBy("label").agg(
        approx_count_distinct("hash").alias("texts")
    )
    counts = counts_df.orderBy(desc("texts"), "label").limit(max_documents).collect()
    rank_cutoff = bisect_left(
        range(max_documents),
        max_documents,
        key=lambda cutoff: sum(min(row.texts, cutoff) for row in counts),
    )
    text_bytes = col("text").cast("binary")
    start = 1 + col("hash") % greatest(length(text_bytes) - _EXCERPT_BYTES, lit(1))
    return (
        hashed_df.join(
            broadcast(
                create_literal_df(labelled_df.sparkSession, counts, counts_df.schema)
            ),
            "label",
        )
        .withColumn("place", col("hash") / 2.0**63 * col("texts"))
        .filter(col("place") < rank_cutoff)
        .select(
            "place",
            "label",
            substring(text_bytes, start.cast("int"), _EXCERPT_BYTES).alias("excerpt"),
        )
        .distinct()
        .orderBy("place", "label", "excerpt")
        .limit(max_documents)
        .collect()
    )


def _iter_training_batches(
    corpora: Sequence[bytes], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels, sampling languages uniformly.

    Half of each batch is truncated so that the model also learns to classify short texts.
    """
    padded = [
        (_PADDING + corpus).translate(NON_BLANK_LOWERED).ljust(_WINDOW_BYTES)
        for corpus in corpora
    ]
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), _WINDOW_BYTES
    )
    offsets = lengths_to_offsets(np.array([len(corpus) for corpus in padded]))
    while True:
        labels = rng.integers(len(corpora), size=_BATCH_SIZE)
        batch = windows[
            rng.integers(
                offsets[labels], offsets[labels + 1] - _WINDOW_BYTES, endpoint=True
            )
        ]
        lengths = rng.integers(
            _MIN_TRAINING_TEXT_LENGTH, _WINDOW_BYTES // 2, size=(_BATCH_SIZE // 2, 1)
        )
        batch[: len(lengths)][np.arange(_WINDOW_BYTES) >= lengths] = SPACE
        yield batch, labels


def _build_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte windows of all texts and each text's offsets into them. Padding separates the texts."""
    contents = [
        _PADDING + content for content in texts.cast(pa.large_binary()).to_pylist()
    ]
    window_counts = [-(-len(content) // _STRIDE) for content in contents]
    joined = (
        b"".join(
            content.ljust(count * _STRIDE)
            for content, count in zip(contents, window_counts)
        )
        + _PADDING
    )
    data = np.frombuffer(joined.translate(NON_BLANK_LOWERED), np.uint8)
    return sliding_window_view(data, _WINDOW_BYTES)[::_STRIDE], lengths_to_offsets(
        np.array(window_counts)
    )
