"""Find near-duplicate embeddings using a neighbour graph, a cosine threshold and a recall audit."""

import warnings

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quarterbook.llm.frames import Batches, bounded_sample, materialize_with_row_ids
from quarterbook.llm.neighbour_descent import (
    DescentSettings,
    NeighbourGraph,
    unit_vectors,
)
from quarterbook.operators.graph import connected_components
from quarterbook.operators.grouping import get_shuffle_partitions, skew_splittable_join
from quarterbook.workspace import materialize_as_table

# Vectors per block when computing cosine similarity matrices.
BLOCK_ROWS = 1024


def _count_tile(tile: pa.Table) -> pa.Table:
    """Count each node's links to the paired block in a tile, which may be its own block."""
    vectors = unit_vectors(tile["embedding"].combine_chunks())
    block, other_block, copies = (
        tile[name].to_numpy() for name in ("block", "other", "copies")
    )
    adjacency = (vectors @ vectors.T >= tile["threshold"][0].as_py()) & (
        other_block[:, None] == block
    )
    np.fill_diagonal(adjacency, False)
    return pa.table({"node": tile["node"], "links": adjacency @ copies})


def _flag_core_nodes(crowded: DataFrame, threshold: float) -> DataFrame:
    """Flag nodes as `core` if within half the threshold angle of their `component` centroid."""
    # The margin forces an explicit comparison for any pair that rounding error could affect.
    min_cosine = np.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("boolean")
    def is_core(embeddings: pa.Array, centroids: pa.Array) -> pa.Array:
        # A zero centroid has no direction, so its component has no core.
        with np.errstate(invalid="ignore"):
            cosines = (unit_vectors(embeddings) * unit_vectors(centroids)).sum(axis=1)
        return pa.array(cosines >= min_cosine)

    centroids = (
        crowded.select("component", posexplode("embedding").alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(avg("value").alias("value"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("mean"))
    )
    return materialize_as_table(
        skew_splittable_join(crowded, centroids, ["component"]).select(
            "component",
            "node",
            "embedding",
            "copies",
            is_core("embedding", "mean").alias("core"),
        )
    )


def count_dense_component_links(crowded: DataFrame, threshold: float) -> DataFrame:
    """Return partial `(node, links)` counts that sum to each node's exact total in its `component`.

    Dense components have more links than the neighbour lists can hold. By the triangle inequality,
    all core nodes link to each other, so they are counted without pairwise comparisons. Core and
    non-core (rim) nodes are hashed into blocks, and each rim block is compared with every block,
    using one matrix multiplication per block pair. Tasks emit only counts, never the pairs.
    """
    flagged = _flag_core_nodes(crowded, threshold)
    is_core = col("core")
    sizes = flagged.groupBy("component").agg(
        ceil(count_if(~is_core) / BLOCK_ROWS).alias("rim_blocks"),
        ceil(count_if(is_core) / BLOCK_ROWS).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
    )
    with_sizes = skew_splittable_join(flagged, sizes, ["component"])
    rim_blocks = col("rim_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    block = when(is_core, rim_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, rim_blocks)
    )
    num_tiles = when(is_core, rim_blocks).otherwise(rim_blocks + core_blocks)
    tile_link_counts = (
        with_sizes.filter(rim_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", explode(sequence(lit(0).cast("long"), num_tiles - 1)))
        .withColumn("threshold", lit(threshold))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(get_shuffle_partitions(crowded), "component", "low", "high")
        .groupBy("component", "low", "high")
        .applyInArrow(_count_tile, "node long, links long")
    )
    return tile_link_counts.union(
        with_sizes.filter(is_core).selectExpr("node", "core_copies - copies")
    )


def _summarise_nodes(
    nodes: DataFrame, graph: NeighbourGraph, threshold: float
) -> DataFrame:
    """Add each node's `component` and its number of `links`, excluding exact duplicates."""
    links = materialize_as_table(graph.links())
    components = connected_components(links)
    symmetric_links = links.selectExpr(
        "stack(2, source, target, target, source) AS (node, partner)"
    )
    neighbours = symmetric_links.join(graph.saturated(), "node").select(
        col("partner").alias("node")
    )
    dense_nodes = (
        neighbours.union(graph.saturated()).distinct().withColumn("crowded", lit(True))
    )
    annotated_nodes = materialize_as_table(
        nodes.join(components, "node", "left")
        .join(dense_nodes, "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .fillna({"crowded": False})
    )
    neighbour_attrs = annotated_nodes.selectExpr(
        "node AS partner", "copies AS links", "crowded AS among_crowd"
    )
    link_counts = (
        symmetric_links.join(neighbour_attrs, "partner")
        .join(annotated_nodes.select("node", "crowded"), "node")
        .filter("NOT (crowded AND among_crowd)")
        .select("node", "links")
        .union(
            count_dense_component_links(annotated_nodes.filter("crowded"), threshold)
        )
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    return materialize_as_table(
        annotated_nodes.join(link_counts, "node", "left").fillna({"links": 0})
    )


def _estimate_recall(summary: DataFrame, threshold: float, size: int) -> float:
    """Estimate mean per-node recall by brute-force comparison of a sample against all nodes."""
    sample = bounded_sample(summary, size, "first_id").toArrow().combine_chunks()
    if not sample:
        return 1.0
    broadcast_sample = summary.sparkSession.sparkContext.broadcast(
        sample.to_batches()[0]
    )

    def count_links(batches: Batches) -> Batches:
        query_batch = broadcast_sample.value
        totals = np.zeros(len(broadcast_sample.value), np.int64)
        queries = unit_vectors(query_batch["embedding"])
        for batch in batches:
            for block in pa.table(batch).to_batches(BLOCK_ROWS):
                vectors = unit_vectors(block["embedding"], queries.shape[1])[
                    :, : queries.shape[1]
                ]
                adjacency = queries @ vectors.T >= threshold
                adjacency &= (
                    query_batch["space"].to_numpy()[:, None]
                    == block["space"].to_numpy()
                )
                adjacency &= (
                    query_batch["node"].to_numpy()[:, None] != block["node"].to_numpy()
                )
                totals += adjacency @ block["copies"].to_numpy()
        yield pa.record_batch(
            {"query": np.flatnonzero(totals), "links": totals[totals > 0]}
        )

    true_counts = (
        summary.mapInArrow(count_links, "query long, links long")
        .groupBy("query")
        .sum("links")
    )
    recalls = [
        sample["links"][query].as_py() / links
        for query, links in sorted(true_counts.collect())
    ]
    return float(np.mean(recalls)) if recalls else 1.0


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: DescentSettings = DescentSettings(),
    audit_size: int = 2000,
    target_recall: float = 0.98,
    attempts: int = 4,
) -> DataFrame:
    """Cluster the near-duplicate rows of `embeddings` (`vec_id`, `embedding`, `label`).

    Two vectors are linked if their labels and dimensions match and their double-precision cosine
    similarity is at least `threshold`. For each row, returns `vec_id`, `n_links` (directly linked
    rows), `component_id` (the smallest id in its connected component), `kept` (whether it has that
    id) and `audited_recall`. There are no false positives, but links may be missed. Recall is
    estimated by comparing `audit_size` vectors with all others. While it is below `target_recall`,
    the search continues with new trees, up to `attempts` times in total, then emits a warning.

    A row has no links if its id, label or vector is null, or the vector is zero or contains a null
    or non-finite value. Identical vectors are searched once; duplicate rows count as copies.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = (
        isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero
    ).eqNullSafe(True)
    nodes = materialize_with_row_ids(
        rows.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("space", xxhash64("label", F.size("embedding"))),
        "node",
    )
    graph = NeighbourGraph(nodes, threshold, settings)
    for _ in range(attempts):
        graph.plant_trees()
        graph.descend()
        summary = _summarise_nodes(nodes, graph, threshold)
        if (
            recall := _estimate_recall(summary, threshold, audit_size)
        ) >= target_recall:
            break
    else:
        warnings.warn(
            f"The audited recall is {recall:.3f}, below the target of {target_recall}"
        )

    component_ids = summary.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = skew_splittable_join(summary, component_ids, ["component"]).selectExpr(
        "label", "embedding", "links + copies - 1 AS n_links", "component_id"
    )
    valid_rows = rows.filter(is_valid).join(clusters, ["label", "embedding"])
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    all_rows = valid_rows.select(invalid_rows.columns).union(invalid_rows)
    return all_rows.withColumns(
        {"kept": is_representative, "audited_recall": lit(recall)}
    )
