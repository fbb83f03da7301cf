"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*, and each node gets a
   list of signatures (see `prefix_signatures`).
2. Nodes that share a signature are candidates. Near-duplicates share dozens, so all signatures
   with the same minimum node are merged into one *group*. A bitmap filter prunes false positives,
   and only the remaining members' texts are shuffled, once to each of their groups.
3. Each group is split into blocks, and each block is verified in one task along with the group's
   centre, its most typical member. Only members left unlinked to the centre are then compared
   with the other blocks.

The cost of a near-duplicate cluster is thus linear in its size, and its pairs are never enumerated.
"""

from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from quarterbook.llm.arrays import to_list_array
from quarterbook.llm.frames import (
    count_keys,
    count_threshold,
    select_with_text_hash,
    join_documents,
    map_texts,
    materialize_with_row_ids,
    materialize_lookup,
)
from quarterbook.llm.prefix_signatures import (
    FREQUENT,
    SignatureGenerator,
    SimilaritySettings,
)
from quarterbook.llm.set_verification import (
    LINKS_SCHEMA,
    may_link,
    sketch_sets,
    verify_tile,
)
from quarterbook.operators.graph import connected_components
from quarterbook.operators.grouping import (
    skew_splittable_join,
    repartition_across_tasks,
)
from quarterbook.workspace import materialize_as_table

# Maximum frequent tokens to broadcast. The rest get single-token signatures, which is still exact.
FREQUENT_TOKENS = 1_000_000
# One in this many of a task's singleton tokens is sampled for the global count.
THINNING_FACTOR = 256
# Target tokens per block of a group. Each member counts as at least 1/1000 of this.
BLOCK_TOKENS = 250_000


def _sign(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Assign each document a `row` id and compute its shingle set's hash, size and signatures."""

    def extract_tokens(texts: pa.Array) -> np.ndarray:
        return np.concatenate(similarity.token_sets(texts)).view(np.int64)

    counts = count_keys(docs, extract_tokens, "long", thinning=THINNING_FACTOR)
    counts = materialize_as_table(counts.where(col("count") >= FREQUENT))
    frequent = counts.where(
        col("count") >= count_threshold(counts, FREQUENT_TOKENS)
    ).toArrow()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent["key"].to_numpy().view(np.uint64)),
            np.append(frequent["count"], 0),
        )
    )

    def compute_signatures(chunk: pa.RecordBatch) -> tuple:
        token_sets = similarity.token_sets(chunk["text"])
        signatures, n_rare = SignatureGenerator(
            similarity, *broadcast_counts.value
        ).sign(token_sets)
        return (
            [blake2b(token_set, digest_size=16).digest() for token_set in token_sets],
            list(map(len, token_sets)),
            n_rare,
            sketch_sets(token_sets, similarity),
            to_list_array(
                np.concatenate(signatures).view(np.int64), list(map(len, signatures))
            ),
        )

    schema = (
        "set_hash binary, n_shingles long, n_rare long, sketch array<array<long>>, "
        "signatures array<long>"
    )
    return materialize_with_row_ids(
        map_texts(select_with_text_hash(docs), compute_signatures, schema), "row"
    )


def _build_candidate_groups(signatures: DataFrame, doc_nodes: DataFrame) -> DataFrame:
    """Return `(group, node)` rows such that any two nodes sharing a signature share a group."""
    duplicates = materialize_lookup(doc_nodes.where("row != node").select("row"))
    postings = signatures.join(duplicates, "row", "left_anti").select(
        col("row").alias("node"), explode("signatures").alias("signature")
    )
    shared = materialize_as_table(
        postings.groupBy("signature")
        .agg(
            F.min("node").alias("group"),
            F.max("node").alias("last"),
            count("*").alias("nodes"),
        )
        .where("nodes > 1")
    )
    # Most shared signatures have only two nodes, the min and the max, so they need no join.
    min_max_nodes = shared.select(
        "group", explode(array("group", "last")).alias("node")
    )
    large_buckets = materialize_lookup(
        shared.where("nodes > 2").select("signature", "group")
    )
    return min_max_nodes.union(
        postings.join(large_buckets, "signature").select("group", "node")
    ).distinct()


def _assign_blocks(
    members: DataFrame, signatures: DataFrame, block_tokens: int
) -> DataFrame:
    """Add each member's `set` and `block`, and its group's block count (`blocks`) and `centre`.

    The centre is the member with the fewest rare tokens.
    """
    sets = signatures.selectExpr(
        "row AS node", "n_rare", "struct(n_shingles, sketch) AS set"
    )
    members = materialize_as_table(members.join(sets, "node"))
    blocks_needed = (
        F.sum(greatest(col("set.n_shingles"), lit(block_tokens // 1000))) / block_tokens
    )
    groups = members.groupBy("group").agg(
        least(ceil(blocks_needed), count("*")).alias("blocks"),
        F.min(struct("n_rare", "node")).node.alias("centre"),
    )
    joined = skew_splittable_join(members, groups, ["group"])
    return joined.withColumn("block", pmod(xxhash64("node"), "blocks")).drop("n_rare")


def _prune_candidates(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep members that could match another in their group. Multi-block groups are not pruned."""
    single_block = candidates.where("blocks = 1")
    others = single_block.selectExpr(
        "group AS their_group", "node AS their_node", "set AS their_set"
    )
    is_peer = expr("group = their_group AND node != their_node")
    may_match = may_link(col("set"), col("their_set"), similarity)
    filtered = single_block.join(others, is_peer & may_match, "left_semi")
    return filtered.union(candidates.where("blocks > 1")).drop("set")


def _verify_candidates(
    assignments: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    every_link: bool,
) -> DataFrame:
    """Shuffle texts to their assigned `(group, block, visited)` tiles and verify each tile."""
    tile_keys = ("group", "block", "visited")
    return materialize_as_table(
        repartition_across_tasks(assignments.join(texts, "node"), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: verify_tile(tile, similarity, every_link), LINKS_SCHEMA
        )
    )


def _within_block_assignments(candidates: DataFrame) -> DataFrame:
    block_expr = (
        "explode(IF(node = centre, sequence(0L, blocks - 1), array(block))) AS block"
    )
    assignments = candidates.selectExpr(
        "group", "node", "node = centre AS leads", block_expr
    )
    return assignments.selectExpr(
        "*", "block AS visited", "true AS asking", "true AS asked"
    )


def _cross_block_assignments(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign tiles that compare `probes` with their whole group. Probes get their own blocks."""
    group_sizes = candidates.groupBy("group").agg(count("*").alias("members"))
    probe_block_counts = (
        probes.groupBy("group", "blocks")
        .agg(count("*").alias("askers"))
        .join(group_sizes, "group")
        .selectExpr("group", "ceil(blocks * askers / members) AS parties")
    )
    probe_side = skew_splittable_join(probes, probe_block_counts, ["group"]).selectExpr(
        "group",
        "node",
        "pmod(xxhash64(node), parties) AS block",
        "explode(sequence(0L, blocks - 1)) AS visited",
        "true AS asking",
        "false AS asked",
    )
    build_side = skew_splittable_join(
        candidates, probe_block_counts, ["group"]
    ).selectExpr(
        "group", "node", "explode(sequence(0L, parties - 1))", "block", "false", "true"
    )
    return probe_side.union(build_side).withColumn("leads", lit(False))


def _self_join(
    docs: DataFrame, words: int, threshold: float, block_tokens: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their `node`, and the links between similar nodes.

    Returns all links if `every_link` is set, otherwise enough to preserve the connected components.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    similarity = SimilaritySettings(words, Fraction(threshold).limit_denominator(10**6))
    signatures = _sign(docs, similarity)
    node_ids = (
        signatures.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("row").alias("node"))
    )
    doc_nodes = materialize_as_table(
        skew_splittable_join(
            signatures.drop("signatures", "sketch", "n_rare"),
            node_ids,
            ["set_hash"],
            "left",
        )
        .withColumn("node", coalesce("node", "row"))
        .drop("set_hash")
    )
    nodes = doc_nodes.where("row = node")
    candidates = _assign_blocks(
        _build_candidate_groups(signatures, doc_nodes), signatures, block_tokens
    )
    candidates = materialize_as_table(_prune_candidates(candidates, similarity))
    candidate_keys = nodes.join(candidates, "node", "left_semi").select(
        "doc_id", "text_hash", "node"
    )
    texts = join_documents(docs.select("doc_id", "text"), candidate_keys, "inner")
    texts = materialize_as_table(texts.select("node", "text").distinct())

    links = _verify_candidates(
        _within_block_assignments(candidates), texts, similarity, every_link
    )
    probes = multi_block = candidates.where("blocks > 1")
    if not every_link:
        symmetric_links = links.selectExpr(
            "stack(2, source, target, target, source) AS (node, centre)"
        )
        unlinked = multi_block.where("node != centre").join(
            symmetric_links, ["node", "centre"], "left_anti"
        )
        probes = materialize_as_table(unlinked)
    if not probes.isEmpty():
        cross_links = _verify_candidates(
            _cross_block_assignments(multi_block, probes), texts, similarity, every_link
        )
        links = links.union(cross_links.where("source != target"))
    return doc_nodes, links


def _with_components(
    docs: DataFrame, words: int, threshold: float, block_tokens: int
) -> DataFrame:
    doc_nodes, links = _self_join(
        docs, words, threshold, block_tokens, every_link=False
    )
    components = connected_components(links.select("source", "target"))
    joined = skew_splittable_join(doc_nodes, components, ["node"], "left")
    return materialize_as_table(
        joined.withColumn("component", coalesce("component", "node"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, group_size)` for each row of `docs`.

    A document's shingles are the distinct word n-grams of length `words` in its full `text`; a
    shorter text forms a single shingle. Text is split on whitespace with A-Z lowercased, and
    shingles are compared by hash. Two documents are linked if the Jaccard similarity of their
    shingle sets is at least `threshold`. `component_id` is the smallest id in the connected
    component, and is null only if all of its ids are null.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows are
    preserved, and other columns are not read. `block_tokens` affects only the execution plan,
    not the result.
    """
    clustered = _with_components(docs, words, threshold, block_tokens)
    groups = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("group_size")
    )
    joined = skew_splittable_join(clustered, groups, ["component"])
    return joined.select("doc_id", "n_shingles", "component_id", "group_size")


def similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Find all links as defined in `near_duplicate_groups`, with exact duplicates collapsed.

    Returns `(doc_id, representative)`, mapping each document to the smallest id with the same
    shingle set, and `(left_id, right_id, jaccard)` for each pair of linked representatives.
    A cluster of n near-duplicates produces about n^2/2 pairs.
    """
    doc_nodes, links = _self_join(docs, words, threshold, block_tokens, every_link=True)
    ids = doc_nodes.groupBy("node").agg(F.min("doc_id").alias("representative"))
    pairs = (
        links.join(ids.toDF("source", "one"), "source")
        .join(ids.toDF("target", "other"), "target")
        .selectExpr(
            "least(one, other) AS left_id",
            "greatest(one, other) AS right_id",
            "jaccard",
        )
    )
    membership = skew_splittable_join(doc_nodes, ids, ["node"]).select(
        "doc_id", "representative"
    )
    return membership, pairs.distinct()


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row from each of its `near_duplicate_groups`.

    Keeps the smallest id, nulls last. Ties between rows with the same id and text are arbitrary.
    """
    clustered = _with_components(docs, words, threshold, BLOCK_TOKENS).where(
        "n_shingles > 0"
    )
    row_counts = clustered.groupBy("component", "doc_id", "text_hash").agg(
        count("*").alias("rows")
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "text_hash")
    min_keys = row_counts.groupBy("component").agg(F.min(sort_key).alias("first"))
    is_canonical = sort_key == col("first")
    flagged = skew_splittable_join(row_counts, min_keys, ["component"]).withColumn(
        "stays", is_canonical
    )
    duplicate_keys = materialize_as_table(
        flagged.where("NOT stays OR rows > 1").drop("first")
    )
    unique_docs = join_documents(
        docs, duplicate_keys.select("doc_id", "text_hash"), "left_anti"
    )
    tied_keys = duplicate_keys.where("stays").select("doc_id", "text_hash")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_documents(docs, tied_keys, "left_semi")
    return unique_docs.union(tied_docs.dropDuplicates(["doc_id", "text"]))
