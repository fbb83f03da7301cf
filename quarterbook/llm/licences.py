"""Detect licence names and notices using a positional index of their rarest terms.

Spark computes the document frequency of each template term, which gives its IDF weight. Each
template's highest-weighted terms serve as anchors, enough that any match must contain at least one.
An anchor in a document gives a candidate start position for the template. The candidate matches if
all required phrases, and enough of the template's weight, occur at the expected offsets from it.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.llm.arrays import sizes_to_offsets, sorted_distinct
from quarterbook.llm.frames import count_keys, map_texts
from quarterbook.llm.licence_templates import TEMPLATES, Template
from quarterbook.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    vocabulary_indices,
    split_words,
)

MATCHES_SCHEMA = (
    "array<struct<first_word: long, label: string, kind: string, score: double>>"
)
# Positions are encoded as text index * TEXT_STRIDE + word index, so no phrase spans two texts.
TEXT_STRIDE = 1 << 32


class _IndexedTemplate(NamedTuple):
    """A template with its term ids, normalized weights, anchor offsets and required phrases."""

    template: Template
    terms: np.ndarray
    shares: np.ndarray
    anchors: np.ndarray
    phrases: list[range]


class _Postings:
    """Positional index mapping each template term to its sorted positions in a chunk of texts."""

    def __init__(self, words: Words, vocabulary: pa.Array):
        terms = vocabulary_indices(words.values, vocabulary)
        hits = np.flatnonzero(terms >= 0)
        hits = hits[np.argsort(terms[hits], kind="stable")]
        text_indices = words.texts()[hits]
        self._places = (
            text_indices * TEXT_STRIDE
            + hits
            - sizes_to_offsets(words.counts)[text_indices]
        )
        self._bounds = np.searchsorted(terms[hits], np.arange(len(vocabulary) + 1))

    def __getitem__(self, term: int) -> np.ndarray:
        return self._places[self._bounds[term] : self._bounds[term + 1]]


def _any_near(positions: np.ndarray, targets: np.ndarray, slop: int) -> np.ndarray:
    return np.searchsorted(positions, targets + slop + 1) > np.searchsorted(
        positions, targets - slop
    )


def _index_template(
    template: Template, vocabulary: pa.Array, idf: np.ndarray, min_score: float
) -> _IndexedTemplate:
    segments = split_words(
        pa.array(re.split("[{}]", template.wording)), NON_ALPHANUMERIC
    )
    offsets = sizes_to_offsets(segments.counts)
    phrases = [
        range(start, stop) for start, stop in zip(offsets[1:-1:2], offsets[2::2])
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"A template of {template.label} needs key phrases, each with words"
        )
    terms = vocabulary_indices(segments.values, vocabulary)
    weights = idf[terms] / idf[terms].sum()
    rarest_first = np.argsort(-weights, kind="stable")
    n_anchors = (
        np.searchsorted(np.cumsum(weights[rarest_first]), 1 - min_score + 1e-9) + 1
    )
    return _IndexedTemplate(template, terms, weights, rarest_first[:n_anchors], phrases)


def _phrase_starts(
    entry: _IndexedTemplate, phrase: range, postings: _Postings
) -> np.ndarray:
    """Return the template start position implied by each exact match of `phrase`."""
    rarest_offset, *other_offsets = sorted(
        phrase, key=lambda offset: -entry.shares[offset]
    )
    starts = postings[entry.terms[rarest_offset]] - rarest_offset
    for offset in other_offsets:
        starts = starts[_any_near(postings[entry.terms[offset]], starts + offset, 0)]
    return starts


def _match_template(
    entry: _IndexedTemplate, postings: _Postings, slop: int, min_score: float
) -> Iterator[tuple[int, float]]:
    """Yield the first required phrase's position and the score for each match of a template."""
    anchor_starts = np.sort(
        np.concatenate([postings[entry.terms[i]] - i for i in entry.anchors])
    )
    if not len(anchor_starts):
        return
    starts, *other_starts = (
        _phrase_starts(entry, phrase, postings) for phrase in entry.phrases
    )
    for required_starts in (anchor_starts, *other_starts):
        starts = starts[_any_near(required_starts, starts, slop)]
    scores = np.zeros(len(starts))
    for offset, (term, weight) in enumerate(zip(entry.terms, entry.shares)):
        scores += weight * _any_near(postings[term], starts + offset, slop)
    scores = scores.round(9)
    is_match = scores >= min_score
    yield from zip(
        (starts[is_match] + entry.phrases[0].start).tolist(), scores[is_match].tolist()
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term in `vocabulary` over all of `docs`."""
    n_terms = len(vocabulary)

    def extract_distinct_terms(texts: pa.Array) -> np.ndarray:
        words = split_words(texts, NON_ALPHANUMERIC)
        terms = vocabulary_indices(words.values, vocabulary)
        doc_term_pairs = sorted_distinct((words.texts() * n_terms + terms)[terms >= 0])
        return np.concatenate([doc_term_pairs % n_terms, np.full(len(texts), n_terms)])

    doc_frequencies = np.zeros(n_terms + 1)
    for term, count in count_keys(docs, extract_distinct_terms, "long").collect():
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[n_terms]) / (1 + doc_frequencies[:n_terms]))


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slop: int = 3,
) -> DataFrame:
    """Scan the full `text` of each row for licences and return `(doc_id, n_words, matches)`.

    Each match has the template's `label` and `kind`, the zero-based word index of its first
    required phrase (`first_word`), and a `score`: the fraction of the template's weight found
    within `slop` words of the expected positions. Case and punctuation are ignored. Matches may
    overlap, and are sorted by position, then label. A null or empty text has no words and no
    matches. Duplicate rows are preserved, and other columns are not read. No text is shuffled.
    """
    template_texts = pa.array([template.wording for template in templates], pa.string())
    vocabulary = split_words(template_texts, NON_ALPHANUMERIC).values.unique()
    idf = _compute_idf(docs, vocabulary)
    index = [
        _index_template(template, vocabulary, idf, min_score) for template in templates
    ]

    def scan_chunk(chunk: pa.RecordBatch) -> tuple:
        words = split_words(chunk["text"], NON_ALPHANUMERIC)
        postings = _Postings(words, vocabulary)
        doc_matches = [[] for _ in range(len(chunk))]
        for entry in index:
            for position, score in _match_template(entry, postings, slop, min_score):
                text_index, word_index = divmod(position, TEXT_STRIDE)
                doc_matches[text_index].append(
                    (word_index, entry.template.label, entry.template.kind, score)
                )
        return words.counts, [sorted(matches) for matches in doc_matches]

    return map_texts(
        docs.select("doc_id", "text"),
        scan_chunk,
        f"n_words long, matches {MATCHES_SCHEMA}",
    )
