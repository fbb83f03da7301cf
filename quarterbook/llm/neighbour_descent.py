"""Approximate nearest neighbour graph construction with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. The input is a table
of `(node, space, embedding)`, and only nodes in the same `space` are compared.

Each step assigns nodes to buckets (*cells*), sorts them, and compares each node with nearby rows in
its cell. Initially, a cell is a random projection tree sorted by leaf. In later steps, it holds one
node's forward and reverse neighbours. Cells are range-partitioned across tasks and their cost is
linear in their size, so hub nodes and large clusters of near-duplicates do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from quarterbook.llm.arrays import to_list_array
from quarterbook.llm.frames import Batches
from quarterbook.operators.grouping import get_shuffle_partitions
from quarterbook.workspace import materialize_as_table

# Each node is compared with at least this many rows on either side of it in a cell.
REACH = 64
TREE_DEPTH = 56
# Use fewer partitions for small inputs to avoid splitting every cell.
PARTITION_ROWS = 4096
COSINE_SENTINEL = -2.0


@dataclass(frozen=True)
class DescentSettings:
    """Parameters that control the NN-descent search effort.

    Each neighbour list starts with a capacity of `neighbours`. While all of its entries are links
    (pairs that meet the similarity threshold), the list is saturated and its capacity doubles, up
    to `largest_list`. Lists are initialized from `trees` random projection trees and refined until
    an iteration increases their link count by no more than the fraction `tolerance`.
    """

    neighbours: int = 6
    largest_list: int = 48
    trees: int = 10
    tolerance: float = 0.002


def unit_vectors(embeddings: pa.ListArray, min_dim: int = 0) -> np.ndarray:
    """Return `embeddings` as L2-normalized float64 vectors, zero-padded to a common dimension."""
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), lengths.max(initial=max(min_dim, 1))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _leaf_ids(tree_ids: range) -> Column:
    """Return the embedding's leaf ID in each tree, with one sign bit per random hyperplane."""

    @arrow_udf("array<long>")
    def compute_leaf_ids(embeddings: pa.Array) -> pa.Array:
        vectors = unit_vectors(embeddings)
        bit_weights = 1 << np.arange(TREE_DEPTH)
        shape = (vectors.shape[1], TREE_DEPTH)
        planes = (
            np.random.default_rng(tree_id).standard_normal(shape)
            for tree_id in tree_ids
        )
        leaf_ids = np.column_stack(
            [(vectors @ normals > 0) @ bit_weights for normals in planes]
        )
        return to_list_array(leaf_ids.ravel(), np.full(len(leaf_ids), len(tree_ids)))

    return compute_leaf_ids("embedding")


def _local_join(members: DataFrame, estimated_rows: int, threshold: float) -> DataFrame:
    """Compare nearby rows within each cell and return `(node, neighbour, cosine)` candidates.

    Each node keeps its top `capacity` candidates with a cosine similarity above its `floor`. Its
    weakest link is also included, because that link connects a dense cluster to the next one.
    """

    def find_candidates(batches: Batches) -> Batches:
        for batch in batches:
            vectors = unit_vectors(batch["embedding"])
            candidates = []
            cell, node, capacity, floor = (
                batch[name].to_numpy() for name in ("cell", "node", "capacity", "floor")
            )
            for start in range(0, len(batch), REACH):
                block = slice(start, start + REACH)
                window = slice(max(start - REACH, 0), start + 2 * REACH)
                cosines = vectors[block] @ vectors[window].T
                cosines[
                    (cell[block, None] != cell[window])
                    | (node[block, None] == node[window])
                ] = COSINE_SENTINEL
                ranked = np.sort(cosines)[:, ::-1]
                row_idx = np.arange(len(cosines))
                cutoff = ranked[
                    row_idx, np.minimum(capacity[block], ranked.shape[1]) - 1
                ]
                selected = (cosines >= cutoff[:, None]) & (cosines > floor[block, None])
                weakest_idx = np.where(cosines >= threshold, cosines, np.inf).argmin(
                    axis=1
                )
                selected[row_idx, weakest_idx] |= (
                    cosines[row_idx, weakest_idx] >= threshold
                )
                row, column = np.nonzero(selected)
                candidates.append(
                    (node[block][row], node[window][column], cosines[selected])
                )
            columns = map(np.concatenate, zip(*candidates))
            yield pa.record_batch(dict(zip(("node", "neighbour", "cosine"), columns)))

    n_partitions = min(
        get_shuffle_partitions(members), estimated_rows // PARTITION_ROWS + 1
    )
    return materialize_as_table(
        members.select("cell", "place", "node", "embedding", "capacity", "floor")
        .repartitionByRange(n_partitions, "cell", "place", "node")
        .sortWithinPartitions("cell", "place", "node")
        .mapInArrow(find_candidates, "node long, neighbour long, cosine double")
    )


class NeighbourGraph:
    """Neighbour lists for `nodes`, plus every link (cosine >= `threshold`) found so far."""

    def __init__(self, nodes: DataFrame, threshold: float, settings: DescentSettings):
        self._nodes = nodes.select("node", "space", "embedding")
        self._size = nodes.count()
        self._threshold = threshold
        self._settings = settings
        self._trees = self._listed_links = 0
        self._links: DataFrame | None = None
        self.lists: DataFrame | None = None

    def links(self) -> DataFrame:
        """Return the deduplicated links as `(source, target)`, with the smaller node ID first."""
        endpoint_columns = ("node", "neighbour")
        pairs = self._links.select(
            least(*endpoint_columns).alias("source"),
            greatest(*endpoint_columns).alias("target"),
        )
        return pairs.distinct()

    def saturated(self) -> DataFrame:
        """Return each `node` whose links fill a maximum-size list; it may have more links."""
        return self.lists.filter(col("n_links") >= self._settings.largest_list).select(
            "node"
        )

    def plant_trees(self) -> None:
        """Add candidate neighbours from a new set of random projection trees."""
        tree_ids = range(self._trees, self._trees + self._settings.trees)
        self._trees = tree_ids.stop
        members = self._nodes.select(
            "*", posexplode(_leaf_ids(tree_ids)).alias("tree", "place")
        )
        members = members.withColumns(
            {
                "cell": xxhash64("space", "tree"),
                "capacity": lit(self._settings.neighbours),
                "floor": lit(COSINE_SENTINEL),
            }
        )
        self._absorb(_local_join(members, self._size * len(tree_ids), self._threshold))

    def descend(self) -> None:
        """Refine the lists with neighbours of neighbours until the link count converges."""
        while True:
            previous_link_count = self._listed_links
            edges = self.lists.select(
                "node", explode("nearest.neighbour").alias("neighbour")
            )
            members = (
                edges.selectExpr(
                    "stack(2, node, neighbour, neighbour, node) AS (cell, node)"
                )
                .distinct()
                .join(self._nodes.join(self.lists.drop("nearest"), "node"), "node")
                .withColumn("place", xxhash64("cell", "node"))
            )
            estimated_rows = self._size * self._settings.neighbours
            self._absorb(_local_join(members, estimated_rows, self._threshold))
            if self._listed_links <= previous_link_count * (
                1 + self._settings.tolerance
            ):
                return

    def _absorb(self, candidates: DataFrame) -> None:
        """Merge `candidates` into the neighbour lists and grow any saturated lists."""
        min_capacity = self._settings.neighbours
        max_capacity = self._settings.largest_list
        links = candidates.filter(col("cosine") >= self._threshold)
        self._links = links if self._links is None else self._links.union(links)
        if self.lists is not None:
            candidates = candidates.unionByName(
                self.lists.select("node", inline("nearest"))
            )
        rank_window = Window.partitionBy("node").orderBy(desc("cosine"), "neighbour")
        nearest = sort_array(collect_list(struct("cosine", "neighbour")), asc=False)
        n_links = count_if(col("cosine") >= self._threshold)
        doublings = greatest(ceil(log2((col("n_links") + 1) / min_capacity)), lit(0))
        floor = try_element_at("nearest.cosine", "capacity")
        self.lists = materialize_as_table(
            candidates.groupBy("node", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= max_capacity)
            .groupBy("node")
            .agg(nearest.alias("nearest"), n_links.alias("n_links"))
            .withColumn(
                "capacity",
                least(min_capacity * 2**doublings, lit(max_capacity)).cast("int"),
            )
            .withColumn("nearest", F.slice("nearest", 1, col("capacity")))
            .withColumn("floor", coalesce(floor, lit(COSINE_SENTINEL)))
        )
        self._listed_links = self.lists.agg(F.sum("n_links")).first()[0] or 0
