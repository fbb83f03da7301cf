"""Vectorised word tokenisation of text batches, operating directly on Arrow buffers.

Only ASCII characters separate words and only A-Z are lowercased, so byte operations suffice and
results do not depend on the locale or Unicode version. Null texts are treated as empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    parent_indices,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.StringArray
    counts: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return parent_indices(self.counts)


def strings_to_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `strings` and the offsets that delimit each string."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    if not len(strings) or data is None:
        return b"", np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def bytes_to_strings(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from bytes and offsets; the inverse of `strings_to_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def allowed_byte_mask(data: bytes, excluded: bytes) -> np.ndarray:
    """Return a mask that is true for each byte of `data` not in `excluded`."""
    table = bytearray(b"\1" * 256)
    for code in excluded:
        table[code] = 0
    return np.frombuffer(data.translate(table), bool)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split `texts` into non-empty words on the ASCII `separators`, lowercasing A-Z."""
    data, offsets = strings_to_bytes(texts)
    in_word = allowed_byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    return Words(
        bytes_to_strings(word_bytes, sizes_to_offsets(lengths)),
        np.diff(np.searchsorted(starts, offsets)),
    )


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def _hash_byte_slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice of `data` using its length and at most its first eight bytes."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    chunks = uint64_windows[starts] & masks.take(lengths, mode="clip")
    return mix64(chunks + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    data, offsets = strings_to_bytes(words)
    lengths = np.diff(offsets)
    hashes = _hash_byte_slices(data, offsets[:-1], lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    parent_idx, chunk_idx = expand_ranges(
        np.ones_like(long_word_ids), (lengths[long_word_ids] - 1) >> 3
    )
    word_ids = long_word_ids[parent_idx]
    np.add.at(
        hashes,
        word_ids,
        _hash_byte_slices(
            data, offsets[word_ids] + 8 * chunk_idx, lengths[word_ids] - 8 * chunk_idx
        ),
    )
    return hashes


def hash_suffixes(words: pa.Array, size: int) -> np.ndarray:
    """Return an unsigned 64-bit hash of the last `size` bytes (at most eight) of each word."""
    data, offsets = strings_to_bytes(words)
    lengths = np.minimum(np.diff(offsets), size)
    return _hash_byte_slices(data, offsets[1:] - lengths, lengths)
