"""The gap-weighted subsequence kernel of Lodhi et al. (2002), applied to the bytes of words.

Two words are similar if they share subsequences of `LENGTH` bytes. A subsequence may skip up to
`GAPS` bytes, and each skip multiplies its weight by `DECAY`, so the kernel tolerates inserted
letters. Start and end markers count as bytes of the word; ASCII punctuation is ignored.

Subsequences are mapped to slots by feature hashing. A weighted sum of kernels over any number of
landmark words reduces to one lookup table, so scoring cost is independent of the landmarks.
"""

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.arrays import expand_ranges, parent_indices
from quarterbook.llm.words import NON_ALPHANUMERIC, strings_to_bytes

LENGTH, GAPS, DECAY = 4, 2, 0.6
SLOT_BITS = 22
# Offsets of a subsequence's remaining bytes relative to its first. The last offset is its span.
SHAPES = sorted(combinations(range(1, LENGTH + GAPS), LENGTH - 1), key=max)


class Subsequences:
    """Hashed subsequence features for a batch of words."""

    def __init__(self, words: pa.Array):
        delimited, _ = strings_to_bytes(
            pc.binary_join_element_wise("\t", words, "\n", "")
        )
        cleaned = delimited.translate(None, NON_ALPHANUMERIC.translate(None, b"\t\n"))
        self._bytes = np.frombuffer(cleaned + bytes(LENGTH + GAPS), np.uint8).astype(
            np.uint32
        )
        self._starts = np.flatnonzero(self._bytes == ord("\t"))
        self._sizes = np.diff(self._starts, append=len(cleaned))
        self._room = np.repeat(self._starts + self._sizes, self._sizes) - np.arange(
            len(cleaned)
        )
        # Scale each word's vector to unit norm. This is exact unless a subsequence repeats in it.
        squared_norms = sum(
            np.maximum(self._sizes - x, 0) * _weight(x) ** 2 for x in map(max, SHAPES)
        )
        self._scales = 1 / np.sqrt(np.maximum(squared_norms, 1))

    def _by_span(self) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Yield, per span, each shape's slots at every byte and the weights (0 past a word's end)."""
        size = len(self._room)
        # Multiplicative hash of the bytes as one integer, computed as a sum of per-byte terms.
        first, *rest = (
            self._bytes * np.uint32(2654435761) << 8 * n for n in range(LENGTH)
        )
        for span, shapes in groupby(SHAPES, key=max):
            shape_terms = (
                [x[offset : offset + size] for x, offset in zip(rest, shape)]
                for shape in shapes
            )
            slots = [
                sum(terms, first[:size]) >> (32 - SLOT_BITS) for terms in shape_terms
            ]
            yield slots, (self._room > span) * _weight(span)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash slot and feature value of every subsequence."""
        word_ids, parts = parent_indices(self._sizes), []
        for shape_slots, weights in self._by_span():
            positions = np.flatnonzero(weights)
            values = weights[positions] * self._scales[word_ids[positions]]
            parts += [
                (word_ids[positions], slots[positions], values) for slots in shape_slots
            ]
        return tuple(map(np.concatenate, zip(*parts)))

    def weighted(self, slot_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's feature vector with `slot_weights`."""
        sums = sum(
            sum(map(slot_weights.take, slots)) * weights
            for slots, weights in self._by_span()
        )
        return np.add.reduceat(sums, self._starts) * self._scales


def _weight(span: int) -> np.float32:
    return np.float32(DECAY ** (span + 1 - LENGTH))


class Landmarks:
    """Nystroem approximation that restricts the kernel to the span of the landmark `words`."""

    def __init__(self, words: pa.Array):
        landmark_ids, slots, values = Subsequences(words).features()
        order = np.argsort(slots, kind="stable")
        self._landmarks = landmark_ids[order]
        self._slots = slots[order]
        self._values = values[order]
        self._count = len(words)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(words, np.ones(len(words), int))
        )
        above_tolerance = eigenvalues > 1e-6
        self._whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Compute the sentence-by-landmark kernel matrix. `lengths` splits `words` into sentences."""
        word_ids, slots, values = Subsequences(words).features()
        starts = np.searchsorted(self._slots, slots)
        query_idx, match_idx = expand_ranges(
            starts, np.searchsorted(self._slots, slots, "right") - starts
        )
        flat_idx = (
            parent_indices(lengths)[word_ids[query_idx]] * self._count
            + self._landmarks[match_idx]
        )
        sums = np.bincount(
            flat_idx,
            values[query_idx] * self._values[match_idx],
            len(lengths) * self._count,
        )
        return sums.reshape(len(lengths), self._count)

    def embed(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return sentence embeddings whose dot products approximate the kernel."""
        return (self.kernel(words, lengths) @ self._whitening).astype(np.float32)

    def table(self, weights: np.ndarray) -> np.ndarray:
        """Convert embedding `weights` to a table of slot weights that gives the same word scores."""
        values = self._values * (self._whitening @ weights)[self._landmarks]
        return np.bincount(self._slots, values, 1 << SLOT_BITS).astype(np.float32)
