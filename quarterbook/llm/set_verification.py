"""Candidate verification for a similarity join: a bitmap filter, then an exact comparison.

Each token toggles one bit of its set's bitmap. The Hamming distance between equal-length bitmaps is
a lower bound on that of their sets (Sandes et al., 2020), so the filter has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, exists, lit, size, zip_with

from quarterbook.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    parent_indices,
)
from quarterbook.llm.prefix_signatures import SimilaritySettings

LINKS_SCHEMA = "source long, target long, jaccard double"


def _build_bitmaps(sets: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Build the concatenated bitmaps of `sets`, with the given `lengths` in 64-bit words."""
    tokens = np.concatenate(sets)
    offsets = sizes_to_offsets(lengths)
    set_ids = parent_indices(list(map(len, sets)))
    word_indices = offsets[set_ids] + (
        (tokens >> 6 & 0xFFFFFFFF).view(np.int64) * lengths[set_ids] >> 32
    )
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (tokens & 63))
    return bitmaps


def sketch_sets(sets: list[np.ndarray], similarity: SimilaritySettings) -> pa.ListArray:
    """Build each set's bitmaps (about one bit per token) at every length a smaller match may use."""
    min_exponents = np.array(
        [(similarity.least_overlap(len(x)) // 96).bit_length() for x in sets]
    )
    counts = np.array([(len(x) // 96).bit_length() for x in sets]) - min_exponents + 1
    set_ids, exponents = expand_ranges(min_exponents, counts)
    bitmaps = _build_bitmaps([sets[set_id] for set_id in set_ids], 1 << exponents)
    return to_list_array(to_list_array(bitmaps.view(np.int64), 1 << exponents), counts)


def may_link(left: Column, right: Column, similarity: SimilaritySettings) -> Column:
    """Return whether two sets pass the size (`n_shingles`) and bitmap (`sketch`) filters."""
    total_size = left.n_shingles + right.n_shingles

    def passes_bitmap_filter(left_bitmap: Column, right_bitmap: Column) -> Column:
        bit_counts = zip_with(
            left_bitmap, right_bitmap, lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        distance = aggregate(bit_counts, lit(0).cast("long"), lambda acc, x: acc + x)
        return (size(left_bitmap) == size(right_bitmap)) & similarity.allows(
            distance, total_size
        )

    return similarity.allows(
        F.abs(left.n_shingles - right.n_shingles), total_size
    ) & exists(
        left.sketch,
        lambda a: exists(right.sketch, lambda b: passes_bitmap_filter(a, b)),
    )


def verify_tile(
    tile: pa.Table, similarity: SimilaritySettings, every_link: bool
) -> pa.Table:
    """Return the links between a tile's query (`asking`) and candidate (`asked`) nodes.

    The bitmap filter prunes most pairs, and the rest are verified by exact intersection. Unless
    `every_link` is set, pairs already in the same connected component are skipped, so n
    near-duplicates need only n - 1 intersections. Each non-root node is then paired with its
    component's root, with a null `jaccard`. The root is the first node in sort order, and nodes
    flagged `leads` sort first, so they take priority as roots.
    """
    tile = tile.sort_by([("leads", "descending"), ("node", "ascending")])
    nodes, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("node", "asking", "asked")
    )
    sets = similarity.token_sets(tile["text"].combine_chunks())
    sizes = np.array(list(map(len, sets)))
    bitmaps = _build_bitmaps(
        sets, np.full(len(sets), int(sizes.mean()) // 32 + 4)
    ).reshape(len(sets), -1)
    roots = np.arange(len(sets))
    is_pending = is_candidate.copy()
    sources, targets, scores = [], [], []
    for query in np.flatnonzero(is_query):
        is_pending[query] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[query]))
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[query]).sum(
            axis=1, dtype=np.int64
        )
        distances = np.maximum(distances, abs(sizes[candidates] - sizes[query]))
        for candidate in candidates[
            similarity.allows(distances, sizes[candidates] + sizes[query])
        ]:
            if roots[candidate] == roots[query]:
                continue
            total_size = sizes[query] + sizes[candidate]
            overlap = len(
                np.intersect1d(sets[query], sets[candidate], assume_unique=True)
            )
            if not similarity.allows(total_size - 2 * overlap, total_size):
                continue
            if every_link:
                sources.append(query)
                targets.append(candidate)
                scores.append(overlap / (total_size - overlap))
            else:
                new_root, old_root = sorted(roots[[query, candidate]])
                roots[roots == old_root] = new_root
    if not every_link:
        targets = np.flatnonzero(roots != np.arange(len(roots)))
        sources = roots[targets]
        scores = [None] * len(targets)
    jaccard = pa.array(scores, pa.float64())
    return pa.table(
        {"source": nodes[sources], "target": nodes[targets], "jaccard": jaccard}
    )
