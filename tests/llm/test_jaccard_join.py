import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.jaccard_join import near_duplicate_groups, similar_pairs
from quarterbook.llm.prefix_signatures import SignatureGenerator, SimilaritySettings
from quarterbook.llm.set_verification import verify_tile
from tests.llm.corpus import (
    assert_rows,
    documents,
    find_components,
    generate_text,
    spaced_words,
    with_edge_case_rows,
    write_corpus,
)

COLUMNS = "doc_id long, n_shingles long, component_id long"


def shingles(text, size):
    words = spaced_words(text)
    return {
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    } - {()}


def links(sets, percent):
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            yield i, j


def expected_components(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    for (doc_id, _), doc_shingles, group in zip(
        rows, sets, find_components(len(rows), links(sets, percent))
    ):
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield doc_id, len(doc_shingles), min(ids, default=None)


@pytest.fixture(scope="module")
def texts():
    """Generate clusters of incrementally edited texts, so many pairs are near the threshold."""
    rng, generated = random.Random(14), []
    boilerplate = generate_text(rng, 25)
    for length, cluster_size in [
        (2, 4),
        (6, 8),
        (25, 20),
        (60, 120),
        (90, 40),
        (400, 10),
        (50, 1),
    ]:
        cluster = [
            (generate_text(rng, length) + f" {boilerplate}" * (length > 40)).split()
        ]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(cluster[:9]))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = generate_text(
                    rng, rng.randint(0, 1)
                ).split()
            cluster.append(words)
        generated += map(" ".join, cluster)
    rng.shuffle(generated)
    return generated


def test_duplicate_groups_match_brute_force(spark, texts, tmp_path):
    boundary_texts = [" ".join(map(str, range(n))) for n in (11, 12)]
    rows = with_edge_case_rows([*texts, *boundary_texts, "X", "Echo\techo ECHO"])
    data_dir = write_corpus(tmp_path, documents=rows)
    assert_rows(
        queries.jaccard_duplicates(spark, data_dir),
        COLUMNS,
        expected_components(rows, 3, 90),
    )


def test_small_block_size_preserves_components(spark, texts):
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(documents(spark, rows), block_tokens=1000)
    assert_rows(actual, COLUMNS, expected_components(rows, 5, 80))


def test_similar_pairs_of_distinct_sets_are_returned_once(spark, texts):
    sets = [shingles(text, 2) for text in texts]
    membership, pairs = similar_pairs(
        documents(spark, enumerate(texts)), 2, 0.85, block_tokens=3000
    )
    representatives = [sets.index(s) if s else n for n, s in enumerate(sets)]
    assert_rows(
        membership, "doc_id long, representative long", enumerate(representatives)
    )
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links(sets, 85)
        if representatives[a] == a and representatives[b] == b
    ]
    assert_rows(pairs, "left_id long, right_id long, jaccard double", expected)


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_share_signature_regardless_of_token_frequency(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        union = np.sort(
            rng.integers(0, 2**63, rng.choice([1, 2, 3, 5, 10, 21, 80]), np.uint64)
        )
        counts = rng.choice([0, 5, 60, 9000], len(union), p=rng.dirichlet([0.3] * 4))
        # Worst case: as many tokens differ as the threshold allows, and they sort first.
        differing = np.argsort(counts, kind="stable")[
            : len(union) * (100 - percent) // 100
        ]
        split_mask = rng.random(len(differing)) < rng.choice([0, 0.5])
        sets = [
            np.delete(union, differing[split_mask]),
            np.delete(union, differing[~split_mask]),
        ]
        generator = SignatureGenerator(
            SimilaritySettings(3, Fraction(percent, 100)),
            pd.Index(union),
            np.append(counts, 0),
        )
        (left, right), _ = generator.sign(sets)
        assert np.intersect1d(left, right).size


def test_single_shared_frequent_token_yields_no_candidates():
    tokens = np.sort(np.random.default_rng(15).integers(0, 2**63, 199, np.uint64))
    generator = SignatureGenerator(
        SimilaritySettings(3, Fraction(9, 10)),
        pd.Index(tokens),
        np.append(np.full(199, 50), 0),
    )
    (left, right), _ = generator.sign(
        [tokens[:100], np.append(tokens[0], tokens[100:])]
    )
    assert not np.intersect1d(left, right).size and len(left) < 50


def test_transitively_connected_nodes_link_to_leader():
    chain = [
        " ".join(map(str, range(start, start + 20))) for start in (6, 0, 4, 100, 2, 8)
    ]
    role_flags = dict.fromkeys(["asking", "asked"], [True] * 6)
    tile = pa.table(
        {"node": np.arange(6), "text": chain, "leads": np.arange(6) == 5, **role_flags}
    )
    edges = verify_tile(tile, SimilaritySettings(1, Fraction(4, 5)), every_link=False)
    assert edges["source"].to_pylist() == [5] * 4
    assert sorted(edges["target"].to_pylist()) == [0, 1, 2, 4]
