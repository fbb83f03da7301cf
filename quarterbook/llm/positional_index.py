"""Positional inverted index and phrase search over a corpus.

The index is a Parquet table sharded by document. Each row is a *segment* that covers a few
megabytes of whole documents and stores a posting list for each of their terms. Postings for even
the most frequent term are therefore distributed as evenly as the corpus itself, and phrase search
never shuffles a posting list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, monotonically_increasing_id, posexplode

from quarterbook.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    batch_slices,
    sorted_distinct,
)
from quarterbook.llm.frames import (
    Batches,
    select_with_text_hash,
    limit_arrow_batch_size,
    text_chunks,
)
from quarterbook.llm.words import NON_ALPHANUMERIC, vocabulary_indices, split_words
from quarterbook.workspace import new_run_folder

SEGMENT_BYTES = 2 << 20
# Number of candidate positions that a search holds in memory at a time.
MAX_CANDIDATES = 500_000
# A posting packs the term ID into the high 32 bits of an integer and the position into the low 32.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
# Rows are large, so Parquet must check the row group size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def _build_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"], NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids)))
    columns = {
        "doc_id": chunk["doc_id"],
        "text_hash": chunk["text_hash"],
        "n_words": words.counts,
        "terms": encoded.dictionary,
        "frequencies": np.bincount(term_ids).astype(np.int32),
        "positions": (postings & POSITION_MASK).astype(np.int32),
    }
    return pa.record_batch(
        {name: to_list_array(x, [len(x)]) for name, x in columns.items()}
    )


def build_index(
    docs: DataFrame, folder: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index the `text` column and write it to a new `folder`, by default under the shared folder.

    Text is tokenized on ASCII punctuation, control characters and spaces, and A-Z is lowercased.
    Each segment stores the `doc_id`, `text_hash` and `n_words` of its documents, its `terms` and
    their `frequencies`, and the concatenated posting lists in `positions`. The index can be reused
    for any benchmark.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def build_segments(batches: Batches) -> Batches:
        return map(_build_segment, text_chunks(batches, segment_bytes))

    segments = limit_arrow_batch_size(select_with_text_hash(docs)).mapInArrow(
        build_segments,
        f"doc_id array<{id_type}>, text_hash array<long>, n_words array<long>, "
        "terms array<string>, frequencies array<int>, positions array<int>",
    )
    segments = segments.withColumn("segment", monotonically_increasing_id())
    folder = folder or new_run_folder(docs.sparkSession, "index")
    segments.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(folder)
    return docs.sparkSession.read.schema(segments.schema).parquet(folder)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return `(segment, document, doc_id, text_hash, n_words)`, keyed by the first two columns."""
    entries = posexplode(arrays_zip("doc_id", "text_hash", "n_words")).alias(
        "document", "entry"
    )
    return index.select("segment", entries).select("segment", "document", "entry.*")


class Segment:
    """One index row, restricted to the posting lists of the terms in `vocabulary`."""

    def __init__(self, batch: pa.RecordBatch, row: int, vocabulary: pa.Array):
        frequencies = batch["frequencies"][row].values.to_numpy()
        vocab_ids = vocabulary_indices(batch["terms"][row].values, vocabulary)
        matched_idx = np.flatnonzero(vocab_ids >= 0)
        starts, self.sizes = np.zeros((2, len(vocabulary)), np.int64)
        starts[vocab_ids[matched_idx]] = sizes_to_offsets(frequencies)[matched_idx]
        self.sizes[vocab_ids[matched_idx]] = frequencies[matched_idx]
        term_ids, posting_idx = expand_ranges(starts, self.sizes)
        postings = (
            term_ids << POSITION_BITS
            | batch["positions"][row].values.to_numpy()[posting_idx]
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)
        self.list_bounds = sizes_to_offsets(self.sizes)
        self.text_bounds = sizes_to_offsets(batch["n_words"][row].values.to_numpy())

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment-local index of the document containing each position."""
        return np.searchsorted(self.text_bounds, positions, "right") - 1

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or a past-the-end value if none."""
        term_keys = term_ids << POSITION_BITS
        posting_idx = np.searchsorted(
            self.postings, term_keys | np.maximum(positions, 0)
        )
        return self.postings[posting_idx] - term_keys

    def search(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield `(phrase, start, end)` arrays for all matches of `phrases` within one document.

        Each row of `phrases` is a phrase. Its terms must appear in order, with at most `slop`
        intervening words in total. Candidates come from the rarest term's posting list and are
        intersected with the remaining lists, rarest first.
        """
        eligible_ids = np.flatnonzero(self.sizes[phrases].all(axis=1))
        for batch_slice in batch_slices(
            self.sizes[phrases[eligible_ids]].min(axis=1), MAX_CANDIDATES
        ):
            term_ids = phrases[eligible_ids[batch_slice]].astype(np.int64)
            offsets = np.argsort(self.sizes[term_ids], axis=1, kind="stable")
            sorted_terms = np.take_along_axis(term_ids, offsets, axis=1)
            rarest = sorted_terms[:, 0]
            phrase_idx, posting_idx = expand_ranges(
                self.list_bounds[rarest], self.sizes[rarest]
            )
            anchor = (self.postings[posting_idx] & POSITION_MASK) - offsets[
                phrase_idx, 0
            ]
            for rank in range(1, term_ids.shape[1]):
                expected = anchor + offsets[phrase_idx, rank]
                within_slop = (
                    self._next(sorted_terms[phrase_idx, rank], expected - slop)
                    <= expected + slop
                )
                phrase_idx = phrase_idx[within_slop]
                anchor = anchor[within_slop]
            phrase_idx, start, end = self._in_order(term_ids, phrase_idx, anchor, slop)
            yield eligible_ids[batch_slice][phrase_idx], start, end

    def _in_order(
        self,
        term_ids: np.ndarray,
        phrase_idx: np.ndarray,
        anchor: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Verify each candidate's term order, trying every start up to `slop` before `anchor`."""
        starts = np.maximum(anchor[:, None] - np.arange(slop + 1), 0)
        candidates = sorted_distinct(
            (phrase_idx[:, None] << POSITION_BITS | starts).ravel()
        )
        phrase_idx = candidates >> POSITION_BITS
        start = candidates & POSITION_MASK
        end = start
        for offset in range(term_ids.shape[1]):
            next_pos = self._next(term_ids[phrase_idx, offset], end)
            within_slop = next_pos <= start + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = next_pos[within_slop] + 1
        same_document = self.document_at(start) == self.document_at(end - 1)
        return phrase_idx[same_document], start[same_document], end[same_document]
