import numpy as np
import pytest

from quarterbook.llm import embedding_dedup, queries
from quarterbook.llm.neighbour_descent import DescentSettings, NeighbourGraph
from tests.llm.corpus import SCHEMAS, assert_rows, find_components, write_corpus
from tests.support import make_df, to_sorted_tuples


def expected_adjacency(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def test_embedding_duplicates_match_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(12)
    base = rng.normal(size=(600, 32))
    clusters = [
        base[n] + 0.11 * rng.normal(size=(k, 32))
        for n, k in enumerate([1, 1, 2, 9, 30, 250])
    ]
    angles = np.arange(12)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    duplicates = base[[5] * 20 + [3, 7, 7, 8]]
    vectors = np.vstack([base, *clusters, chain, 3 * base[[9]], duplicates]).astype(
        np.float32
    )
    labels = np.array([0] * (len(vectors) - 1) + [1])
    adjacency = expected_adjacency(vectors.astype(float)) & (labels[:, None] == labels)
    groups = find_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (n, adjacency[n].sum(), min(group), min(group) == n)
        for n, group in enumerate(groups)
    ]

    nan, inf = float("nan"), float("inf")
    edge_cases = [
        (x, 0) for x in (None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [-inf, 1.0])
    ] * 2
    edge_cases += [([1.0], None), ([1.0], None), ([1.0], 0), ([1.0, 0.0], 0)]
    rows = [
        (n, vector.tolist(), label)
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    rows += [(5000 + n, *row) for n, row in enumerate(edge_cases)] + [(None, [1.0], 0)]
    expected += [(id_, 0, id_, True) for id_, *_ in rows[len(vectors) :]]
    assert_rows(
        queries.embedding_duplicates(spark, write_corpus(tmp_path, embeddings=rows)),
        "vec_id long, n_links long, component_id long, kept boolean",
        expected,
    )


@pytest.fixture(scope="module")
def sphere():
    return np.random.default_rng(13).normal(size=(2500, 4)).astype(np.float32)


def test_nn_descent_recovers_links_missed_by_initial_trees(spark, sphere):
    rows = [(n, 0, vector.tolist()) for n, vector in enumerate(sphere)]
    nodes = make_df(spark, rows, "node long, space long, embedding array<float>")
    expected = set(zip(*np.nonzero(np.triu(expected_adjacency(sphere.astype(float))))))
    graph = NeighbourGraph(nodes, 0.98, DescentSettings(trees=2, tolerance=0.02))
    graph.plant_trees()
    initial = set(to_sorted_tuples(graph.links()))
    graph.descend()
    refined = set(to_sorted_tuples(graph.links()))
    assert initial < refined <= expected
    assert len(expected - refined) < len(expected - initial) / 2


def test_audit_warns_on_low_recall(spark, sphere):
    embeddings = make_df(
        spark, [(n, x.tolist(), 0) for n, x in enumerate(sphere)], SCHEMAS["embeddings"]
    )
    with pytest.warns(UserWarning, match="audited recall"):
        result_df = embedding_dedup.near_duplicate_vectors(
            embeddings,
            settings=DescentSettings(neighbours=1, trees=1, tolerance=9),
            audit_size=2500,
            attempts=1,
        )
    result = result_df.toArrow().sort_by("vec_id")
    expected = expected_adjacency(sphere.astype(float)).sum(axis=1)
    recall = np.mean(
        result["n_links"].to_numpy()[expected > 0] / expected[expected > 0]
    )
    assert result["audited_recall"][0].as_py() == pytest.approx(recall)


def make_embedding_df(spark, vectors, copies):
    rows = [(0, n, x.tolist(), int(k)) for n, (x, k) in enumerate(zip(vectors, copies))]
    return make_df(
        spark, rows, "component long, node long, embedding array<double>, copies long"
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(tile):
        raise AssertionError("Members of the core were compared")

    monkeypatch.setattr(embedding_dedup, "_count_tile", fail_if_called)
    vectors = 1 + 0.02 * np.random.default_rng(14).normal(size=(3000, 16))
    counts_df = embedding_dedup.count_dense_component_links(
        make_embedding_df(spark, vectors, [2] * 3000), 0.98
    )
    assert_rows(counts_df, "node long, links long", [(n, 5998) for n in range(3000)])


@pytest.mark.parametrize("mirrored", [False, True])
def test_core_and_border_link_totals_match_brute_force(spark, monkeypatch, mirrored):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(15)
    vectors = np.rint(100 + rng.uniform(0, 25, (300, 1)) * rng.normal(size=(300, 8)))
    vectors = np.vstack([vectors, -vectors]) if mirrored else vectors
    copies = rng.integers(1, 4, len(vectors))
    counts_df = embedding_dedup.count_dense_component_links(
        make_embedding_df(spark, vectors, copies), 0.98
    )
    totals = dict(counts_df.groupBy("node").sum("links").collect())
    assert totals == dict(enumerate(expected_adjacency(vectors) @ copies))
