"""Content and metadata feature views for the quality classifiers. All features are in [0, 1]."""

import numpy as np
import pyarrow as pa

from quarterbook.llm.arrays import parent_indices, mix64
from quarterbook.llm.words import (
    WHITE_SPACE,
    hash_suffixes,
    hash_words,
    split_words,
    strings_to_bytes,
)

WORD_SLOTS = 192
ENDING_SLOTS = 128
ORIGIN_SLOTS = 32
N_BINS = 8
# Byte classes: uppercase letters, digits, spaces, newlines, prose punctuation, other symbols.
BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)


def _encode_piecewise_linear(*features: np.ndarray) -> np.ndarray:
    """Encode features as ramps over equal bins of [0, 1] so a linear model can fit nonlinearities."""
    return np.hstack(
        [np.clip(x[:, None] * N_BINS - np.arange(N_BINS), 0, 1) for x in features]
    )


def _sqrt_slot_frequencies(
    row_idx: np.ndarray, hashes: np.ndarray, n_rows: int, n_slots: int
) -> np.ndarray:
    """Return the square root of each hash slot's relative frequency, per row."""
    flat_idx = row_idx * n_slots + (hashes % n_slots).astype(np.int64)
    counts = np.bincount(flat_idx, minlength=n_rows * n_slots).reshape(n_rows, n_slots)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each row's items that duplicate an earlier item in that row."""
    row_idx = parent_indices(counts)
    sorted_keys = np.sort(row_idx << 40 | (hashes >> 24).astype(np.int64))
    n_duplicates = np.bincount(
        row_idx[1:][sorted_keys[1:] == sorted_keys[:-1]], minlength=len(counts)
    )
    return n_duplicates / np.maximum(counts, 1)


def content_view(chunk: pa.RecordBatch) -> np.ndarray:
    """Extract hashed word and suffix frequencies, plus word and bigram duplicate fractions."""
    words = split_words(chunk["text"], WHITE_SPACE)
    row_idx = words.texts()
    hashes = hash_words(words.values)
    previous_hashes = np.roll(hashes, 1) * (np.diff(row_idx, prepend=-1) == 0)
    return np.hstack(
        [
            _sqrt_slot_frequencies(row_idx, hashes, len(chunk), WORD_SLOTS),
            _sqrt_slot_frequencies(
                row_idx, hash_suffixes(words.values, 2), len(chunk), ENDING_SLOTS
            ),
            _encode_piecewise_linear(
                _duplicate_fraction(hashes, words.counts),
                _duplicate_fraction(mix64(previous_hashes) + hashes, words.counts),
            ),
        ]
    )


def metadata_view(chunk: pa.RecordBatch) -> np.ndarray:
    """Extract non-lexical features: source, language, size, layout and byte class distribution."""
    data, offsets = strings_to_bytes(chunk["text"])
    sizes, n_rows = np.diff(offsets), len(chunk)
    texts = np.split(np.frombuffer(data, np.uint8), offsets[1:-1])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
    class_counts = [
        byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES
    ]
    class_features = np.sqrt(
        [*class_counts, sizes - sum(class_counts)] / np.maximum(sizes, 1)
    )
    lines = split_words(chunk["text"], b"\n")
    category_hashes = (
        hash_words(chunk[name].cast(pa.string())) for name in ("source", "lang")
    )
    return np.hstack(
        [
            *(
                _sqrt_slot_frequencies(np.arange(n_rows), hashes, n_rows, ORIGIN_SLOTS)
                / 4
                for hashes in category_hashes
            ),
            _encode_piecewise_linear(
                *class_features,
                np.log1p(sizes) / 12,
                np.log1p(sizes / np.maximum(lines.counts, 1)) / 8,
                _duplicate_fraction(hash_words(lines.values), lines.counts),
            ),
        ]
    )
