"""Vectorized word tokenization and span removal for batches of texts.

A translation table is a 256-byte lookup that normalises UTF-8 text and maps every separator to a space.
Non-ASCII bytes are always treated as word characters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanloom.llm.arrays import lengths_to_offsets, merge_ranges, segment_ids

SPACE = ord(" ")
_BYTES = [bytes([code]) for code in range(256)]

NON_BLANK = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
NON_BLANK_LOWERED = NON_BLANK.lower()
ALPHANUMERIC_LOWERED = b"".join(
    byte.lower() if byte.isalnum() or byte > b"\x7f" else b" " for byte in _BYTES
)

# Zero-based, half-open ranges of word positions.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


class TokenizedTexts(NamedTuple):
    """The words in a batch of texts, stored as a flat array with per-text offsets."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are only comparable within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def codes_and_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's dictionary code and a 64-bit hash that is stable across batches."""
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        codes = encoded.indices.to_numpy()
        return (
            codes,
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
                codes
            ],
        )


class SpanRemovalResult(NamedTuple):
    """Per-text results of span removal. ``rest`` is the remaining text, or null if nothing was removed."""

    n_words: np.ndarray
    n_cut: np.ndarray
    spans: pa.Array
    rest: pa.Array


def to_utf8_bytes(
    texts: pa.Array, translation_table: bytes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null texts, applying ``translation_table`` if given."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    content = data[offsets[0] : offsets[-1]].to_pybytes().translate(translation_table)
    return np.frombuffer(content, np.uint8), offsets - offsets[0]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    trimmed = pc.ascii_trim_whitespace(
        _to_string_array(*to_utf8_bytes(texts, translation_table))
    )
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
    counts = np.zeros(len(texts), np.int64)
    counts[has_words] = word_lists.value_lengths().to_numpy()
    return TokenizedTexts(word_lists.flatten(), lengths_to_offsets(counts))


def remove_spans(
    texts: pa.Array, spans: pa.Array, translation_table: bytes
) -> SpanRemovalResult:
    """Remove the word ``spans`` and their trailing separators from each text. Spans may overlap."""
    data, byte_offsets = to_utf8_bytes(texts)
    word_starts = _word_start_offsets(texts, translation_table)
    word_offsets = np.searchsorted(word_starts, byte_offsets)

    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = word_offsets + np.arange(len(word_offsets))
    span_offsets = padded_offsets[
        segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    starts, ends = merge_ranges(
        *(field.to_numpy() + span_offsets for field in spans.flatten().flatten())
    )
    text_idx = np.searchsorted(padded_offsets, starts, side="right") - 1
    starts = starts - padded_offsets[text_idx]
    ends = ends - padded_offsets[text_idx]

    def sum_by_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    word_to_byte = np.append(word_starts, len(data))
    start_bytes = word_to_byte[word_offsets[text_idx] + starts]
    end_bytes = np.minimum(
        word_to_byte[word_offsets[text_idx] + ends], byte_offsets[text_idx + 1]
    )
    run_lengths = np.diff(
        np.column_stack([start_bytes, end_bytes]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining = _to_string_array(
        data[keep_mask],
        byte_offsets - lengths_to_offsets(sum_by_text(end_bytes - start_bytes)),
    )
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return SpanRemovalResult(
        n_words=np.diff(word_offsets),
        n_cut=sum_by_text(ends - starts),
        spans=pa.ListArray.from_arrays(lengths_to_offsets(sum_by_text()), merged_spans),
        rest=pc.if_else(sum_by_text() > 0, remaining, None),
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_start_offsets(texts: pa.Array, translation_table: bytes) -> np.ndarray:
    """Return the starting byte offset of each word in the concatenated texts."""
    data, offsets = to_utf8_bytes(texts, translation_table)
    follows_boundary = np.concatenate([[True], data == SPACE])
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & (data != SPACE))
