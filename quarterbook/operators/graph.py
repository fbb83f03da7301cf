"""Algorithms on a directed graph represented as distinct `(source, target)` edges.

Each iteration doubles the path length covered or shrinks the graph by a constant factor, so a
chain of n edges takes about log n iterations. Each iteration ends in a reliable checkpoint.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when, xxhash64

from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.workspace import (
    materialize,
    materialize_as_table,
    materialize_and_count,
)

# Maximum number of edges that a task processes at once, which bounds its memory use.
CHUNK_ROWS = 1_000_000


def _as_next_hop(df: DataFrame) -> DataFrame:
    """Rename `source` to `target` and prefix the other columns with `next_` for a self-join."""
    return df.toDF(
        *("target" if name == "source" else f"next_{name}" for name in df.columns)
    )


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum `hops` for every `(source, target)` connected by one or more edges.

    A shortest path of n + 1 to 2n hops has a prefix of exactly n hops, so only those are extended.
    """
    paths_df = materialize(edges_df.select("source", "target", lit(1).alias("hops")))
    max_hops, extendable = 1, True
    while extendable:
        extended_df = (
            paths_df.filter(col("hops") == max_hops)
            .join(_as_next_hop(paths_df), "target")
            .selectExpr("source", "next_target AS target", "hops + next_hops AS hops")
        )
        max_hops *= 2
        grouped_paths = paths_df.unionByName(extended_df).groupBy("source", "target")
        paths_df, extendable = materialize_and_count(
            grouped_paths.agg(F.min("hops").alias("hops")), col("hops") == max_hops
        )
    return paths_df


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Resolve each `source` to its terminal `target`, given at most one outgoing edge per node.

    `target` is null for a path that enters a cycle. If an iteration resolves no new paths, none of
    the remaining paths can terminate.
    """
    paths_df, num_active = materialize_and_count(
        edges_df.withColumn("ended", lit(False)), ~col("ended")
    )
    prev_num_active = None
    while num_active and num_active != prev_num_active:
        extended_df = paths_df.join(_as_next_hop(paths_df), "target", "left").select(
            "source",
            coalesce("next_target", "target").alias("target"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
        prev_num_active = num_active
        paths_df, num_active = materialize_and_count(extended_df, ~col("ended"))
    return paths_df.select("source", when(col("ended"), col("target")).alias("target"))


def compute_terminal_shares(edges_df: DataFrame) -> DataFrame:
    """Compute the `share` of each `source` that reaches each terminal `target` in a DAG.

    Each node splits its share equally among its outgoing edges.
    """
    edges_df = materialize(edges_df)
    weights_df = edges_df.groupBy("source").agg((1 / F.count("*")).alias("share"))
    shares_df = skew_splittable_join(edges_df, weights_df, ["source"]).withColumn(
        "ended", lit(False)
    )
    has_active_paths = True
    while has_active_paths:
        propagated_df = (
            shares_df.filter("NOT ended")
            .join(_as_next_hop(shares_df), "target", "left")
            .selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "share * coalesce(next_share, 1) AS share",
                "coalesce(next_ended, true) AS ended",
            )
        )
        aggregated_df = (
            shares_df.filter("ended")
            .unionByName(propagated_df)
            .groupBy("source", "target")
            .agg(F.sum("share").alias("share"), bool_or("ended").alias("ended"))
        )
        shares_df, has_active_paths = materialize_and_count(
            aggregated_df, ~col("ended")
        )
    return shares_df.drop("ended")


def _local_roots(
    edges_df: DataFrame, seed: int, chunk_rows: int, single_chunk: bool
) -> DataFrame:
    """Return `(node, root)` for the connected components within each chunk of each partition.

    The root is the member with the lowest hash. Edges are emitted in both directions, so a node
    remains a root only if it is the minimum in some neighbourhood. Changing `seed` re-randomises
    which nodes those are.
    """

    def find_chunk_roots(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["source"].chunks + chunk["target"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate([chunk["source_hash"], chunk["target_hash"]])
        hash_order = np.argsort(hashes, kind="stable")
        sources, targets = np.split(np.argsort(hash_order)[codes], 2)
        roots = np.arange(len(hash_order))
        while (sources != targets).any():
            np.minimum.at(
                roots, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
            sources, targets = roots[sources], roots[targets]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while buffer.num_rows >= chunk_rows:
                yield find_chunk_roots(buffer.slice(0, chunk_rows))
                buffer = buffer.slice(chunk_rows)
        if buffer:
            yield find_chunk_roots(buffer)

    node_type = edges_df.schema["source"].dataType.simpleString()
    undirected_df = edges_df.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return (
        (
            undirected_df.coalesce(1)
            if single_chunk
            else undirected_df.hint("rebalance", "source")
        )
        .sortWithinPartitions("source")
        .withColumns(
            {f"{name}_hash": xxhash64(name, lit(seed)) for name in ("source", "target")}
        )
        .mapInArrow(find_partition_roots, f"node {node_type}, root {node_type}")
    )


def connected_components(
    edges_df: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return `(node, component)` for every edge endpoint, treating the graph as undirected.

    `component` is an arbitrary member node. Each task contracts its edges locally. A node assigned
    several roots links them, and those links form the much smaller graph for the next iteration.
    A high-degree node's edges can span many tasks without changing the result. Once the remaining
    edges fit in one chunk, a final iteration contracts them together.
    """
    levels, single_chunk = [], False
    for seed in count():
        roots_df = materialize_as_table(
            _local_roots(edges_df, seed, chunk_rows, single_chunk)
        )
        parents_df = roots_df.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(parents_df)
        if single_chunk:
            break
        root_edges_df = (
            roots_df.join(parents_df, "node")
            .filter("root != component")
            .selectExpr("root AS source", "component AS target")
        )
        edges_df, num_edges = materialize_and_count(root_edges_df.distinct(), lit(True))
        if not num_edges:
            break
        single_chunk = 2 * num_edges <= chunk_rows
    components_df = levels.pop()
    for parents_df in reversed(levels):
        merged_df = components_df.toDF("component", "merged")
        components_df = skew_splittable_join(
            parents_df, merged_df, ["component"], "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return components_df
