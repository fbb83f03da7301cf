"""Prefix filtering with k-wise token signatures (Wang et al., 2016).

A token is a word shingle. Tokens follow a global order, rarest first. Each set generates signatures
from a prefix in that order, given that a similar set may lack at most `slack` of its tokens:

- A rare token is a signature on its own.
- Frequent tokens would produce too many candidate pairs. Each frequency class is hash-partitioned
  into buckets, and every combination of k tokens in a bucket forms a signature, with k = 2 or 3
  depending on the class.

Eliminating all signatures of a bucket with n tokens requires n - k + 1 missing tokens. The prefix
is extended until the total across buckets exceeds `slack`. Two similar sets therefore always share
a signature, whichever tokens are classed as frequent: counts affect performance, never correctness.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa

from quarterbook.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    mix64,
    sorted_distinct,
)
from quarterbook.llm.words import WHITE_SPACE, hash_words, split_words, strings_to_bytes

# Minimum token frequencies for 2-wise and 3-wise signatures, respectively.
FREQUENT, VERY_FREQUENT = 4, 4096


@dataclass(frozen=True)
class SimilaritySettings:
    """The shingle size in `words` and the Jaccard similarity `threshold` for a match."""

    words: int
    threshold: Fraction

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this `size` shares with any matching set."""
        return math.ceil(self.threshold * size)

    def allows(self, diff_sizes: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair matches, given its symmetric difference and summed set sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_sizes * (denominator + numerator) <= total_sizes * (
            denominator - numerator
        )

    def token_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text shorter than the shingle size yields one shingle. The high bits decrease
        with shingle length. Long words are rare, so the shingles least likely to occur by chance
        sort first, without the cost of counting frequencies.
        """
        words = split_words(texts, WHITE_SPACE)
        hashes, (_, offsets) = hash_words(words.values), strings_to_bytes(words.values)
        widths = np.minimum(words.counts, self.words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        text_idx, first = expand_ranges(sizes_to_offsets(words.counts)[:-1], n_shingles)
        width = widths[text_idx]
        last, tokens = first + width - 1, width.astype(np.uint64)
        for step in range(self.words):
            tokens = (
                tokens * np.uint64(0x9E3779B97F4A7C15)
                + hashes[np.minimum(first + step, last)]
            )
        length_rank = 63 - np.minimum(
            (offsets[last + 1] - offsets[first]) * 4 // self.words, 63
        )
        tokens = length_rank.astype(np.uint64) << 58 | mix64(tokens) >> 6
        return [
            sorted_distinct(part)
            for part in np.split(tokens, sizes_to_offsets(n_shingles)[1:-1])
        ]


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates prefix signatures for token sets.

    `counts` holds the frequency of each `frequent` token, followed by a 0 for all other tokens.
    """

    similarity: SimilaritySettings
    frequent: pd.Index
    counts: np.ndarray

    def sign(self, token_sets: list[np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
        """Return the signatures and the number of rare tokens for each set."""
        counts = self.counts[self.frequent.get_indexer(np.concatenate(token_sets))]
        counts = np.split(counts, sizes_to_offsets(list(map(len, token_sets)))[1:-1])
        n_rare = [
            len(set_counts) - np.count_nonzero(set_counts) for set_counts in counts
        ]
        return list(map(self._signatures, token_sets, counts)), n_rare

    def _signatures(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        min_match_size = self.similarity.least_overlap(len(tokens))
        coverage = len(tokens) - min_match_size + 1
        rare_tokens = tokens[counts == 0][:coverage]
        if len(rare_tokens) == min(coverage, len(tokens)):
            return rare_tokens
        order = np.argsort(counts, kind="stable")[len(rare_tokens) :]
        # A pair matches on the smaller set's bucketing, so cover every size that set could have.
        min_bits, max_bits = (
            self._cell_bits(size) for size in (min_match_size, len(tokens))
        )
        kwise_signatures = (
            _prefix_signatures(
                tokens[order], counts[order], coverage - len(rare_tokens), bucket_bits
            )
            for bucket_bits in range(min_bits, max_bits + 1)
        )
        return sorted_distinct(np.concatenate([rare_tokens, *kwise_signatures]))

    def _cell_bits(self, size: int) -> int:
        """Return log2 of the buckets per class: about one per prefix token, to limit combinations."""
        return (size - self.similarity.least_overlap(size) + 1).bit_length() - 1


def _prefix_signatures(
    tokens: np.ndarray, counts: np.ndarray, coverage: int, bucket_bits: int
) -> np.ndarray:
    """Return the signatures of the shortest prefix that reaches `coverage`.

    Coverage is the number of tokens that must be missing to eliminate all of a prefix's signatures.
    """
    arity = np.where(counts >= VERY_FREQUENT, 3, 2)
    buckets = (tokens % (1 << bucket_bits)).astype(np.int64) * 4 + arity
    order = np.argsort(buckets, kind="stable")
    rank_in_bucket = np.empty(len(tokens), np.int64)
    rank_in_bucket[order] = np.arange(len(tokens)) - np.searchsorted(
        buckets[order], buckets[order]
    )
    prefix_length = (
        np.searchsorted(np.cumsum(rank_in_bucket >= arity - 1), coverage) + 1
    )
    prefix = order[order < prefix_length]
    hashes = mix64(tokens[prefix])
    rank_in_bucket = rank_in_bucket[prefix]
    arity = arity[prefix]
    # Two sets that are both too small to reach the coverage match on plain prefixes instead.
    signatures = [tokens[: coverage * (prefix_length > len(tokens))]]
    for k in (2, 3):
        for lags in combinations(
            range(1, rank_in_bucket[arity == k].max(initial=0) + 1), k - 1
        ):
            last_idx = np.flatnonzero((arity == k) & (rank_in_bucket >= lags[-1]))
            signatures.append(
                sum((hashes[last_idx - lag] for lag in lags), hashes[last_idx])
            )
    return np.concatenate(signatures)
