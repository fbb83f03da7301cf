"""Detect benchmark contamination in a training corpus using its positional index."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quarterbook.llm.arrays import sizes_to_offsets, expand_ranges
from quarterbook.llm.frames import Batches, limit_arrow_batch_size, join_documents
from quarterbook.llm.positional_index import (
    POSITION_BITS,
    POSITION_MASK,
    Segment,
    build_index,
    indexed_documents,
)
from quarterbook.llm.words import NON_ALPHANUMERIC, split_words
from quarterbook.workspace import materialize_as_table

# Bytes of benchmark text to broadcast and search per pass. Larger benchmarks take more passes.
BLOCK_BYTES = 4 << 20


class _Windows(NamedTuple):
    """N-grams for a block of items. `groups` holds item indices and word ids per n-gram length."""

    item_ids: pa.Array
    vocabulary: pa.Array
    groups: list[tuple[np.ndarray, np.ndarray]]


def _build_windows(items: pa.Table, window: int) -> _Windows:
    words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    lengths = np.minimum(words.counts, window)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        window_counts = np.where(lengths == length, words.counts - length + 1, 0)
        item_indices, starts = expand_ranges(
            sizes_to_offsets(words.counts)[:-1], window_counts
        )
        ngrams = encoded.indices.to_numpy()[starts[:, None] + np.arange(length)]
        distinct = np.unique(np.column_stack([item_indices, ngrams]), axis=0)
        groups.append((distinct[:, 0].copy(), distinct[:, 1:].astype(np.int32)))
    return _Windows(items["item_id"].combine_chunks(), encoded.dictionary, groups)


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping `[start, end)` intervals."""
    starts, ends = np.sort(spans, axis=0).T
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])


def _find_passages(segment: Segment, windows: _Windows, slop: int) -> dict:
    """Return the merged spans of each item's exact and proximity matches in one segment."""
    spans = np.empty((0, 2), np.int64)
    for items, ngrams in windows.groups:
        for ngram_indices, start, end in segment.search(ngrams, slop):
            # Pack the item and exact-match flag into the high bits, so one sort merges all spans.
            offset = (
                2 * items[ngram_indices] + (end - start == ngrams.shape[1])
            ) << POSITION_BITS
            spans = _merge_overlaps(
                np.vstack([spans, np.column_stack([offset + start, offset + end])])
            )
    item_indices, is_exact = np.divmod(spans[:, 0] >> POSITION_BITS, 2)
    start, end = (spans & POSITION_MASK).T
    doc_indices = segment.document_at(start)
    return {
        "document": doc_indices.astype(np.int32),
        "start": start - segment.text_bounds[doc_indices],
        "end": end - segment.text_bounds[doc_indices],
        "item_id": windows.item_ids.take(item_indices),
        "exact": is_exact.astype(bool),
    }


def _search_block(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    broadcast_windows = index.sparkSession.sparkContext.broadcast(
        tuple(_build_windows(items.toArrow(), window))
    )

    def search_partition(batches: Batches) -> Batches:
        windows = _Windows(*broadcast_windows.value)
        for batch in batches:
            for row, segment_id in enumerate(batch["segment"].to_pylist()):
                matches = _find_passages(
                    Segment(batch, row, windows.vocabulary), windows, slop
                )
                yield pa.record_batch(
                    {"segment": np.full(len(matches["start"]), segment_id)} | matches
                )

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"segment long, document int, start long, end long, item_id {id_type}, exact boolean"
    postings = limit_arrow_batch_size(index.drop("doc_id", "text_hash"))
    passages = materialize_as_table(postings.mapInArrow(search_partition, schema))
    broadcast_windows.unpersist()
    return passages


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the sorted `spans`."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span).words


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each indexed document with the `benchmark` (`item_id`, `text`) passages it contains.

    A window is an n-gram of `window` words from an item, or the whole item if shorter. It matches
    exactly, or by proximity with up to `slop` inserted words. Returns `doc_id`, `text_hash`,
    `n_words`, `n_hit` (words in exact matches), `n_near` (words in any match), `item_ids` (items
    matched exactly) and `passages`: `(start, end, item_id, exact)`, as end-exclusive word offsets.

    Null and empty texts have no words and match nothing. Duplicate documents are preserved; items
    are deduplicated. An item with a null id adds to the word counts but is omitted from `item_ids`.
    """
    items = benchmark.select("item_id", "text").distinct()
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = (
        _search_block(index, items.filter(block_id == n), window, slop)
        for n in range(num_blocks)
    )
    passages = sort_array(collect_set(struct("start", "end", "item_id", "exact")))
    by_document = reduce(DataFrame.union, matches).groupBy("segment", "document")
    exact_passages = F.filter("passages", lambda passage: passage.exact)
    return (
        indexed_documents(index)
        .join(
            by_document.agg(passages.alias("passages")), ["segment", "document"], "left"
        )
        .withColumn("passages", coalesce("passages", array()))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            _count_covered_words(exact_passages).alias("n_hit"),
            _count_covered_words(col("passages")).alias("n_near"),
            sort_array(array_distinct(array_compact(exact_passages.item_id))).alias(
                "item_ids"
            ),
            "passages",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows of `docs` with an exact n-gram match in `benchmark`, leaving the rest unchanged."""
    contamination = find_contamination(build_index(docs), benchmark, window, slop=0)
    return join_documents(
        docs,
        contamination.filter("n_hit > 0").select("doc_id", "text_hash"),
        "left_anti",
    )
