"""Tests comparing operators with brute force, using tiny blocks so every key counts as skewed."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from string import ascii_lowercase, digits

import pytest
from pyspark.sql.functions import explode, sequence

from quarterbook.operators import graph, grouping, similarity, temporal
from quarterbook.operators.reconcile import reconcile, diff_rows
from quarterbook.operators.vintages import preferred_vintage
from quarterbook.sources.inputs import read_table
from tests.small_release import ledger_row
from tests.support import assert_same_rows, make_input_df, make_df, to_sorted_tuples

EDGES_SCHEMA = "source string, target string"
TEXTS_SCHEMA = "scope long, text string"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def generate_misspellings(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicate `(scope, text)` rows from random strings of 0 to 40 characters."""
    rng, texts = random.Random(seed), set()
    for length in [*range(18), 25, 40]:
        chars = rng.choices("abcd \U00020bb7", k=length)
        for _ in range(8):
            texts.add((rng.choice([1, 1, 1, 2]), "".join(chars)))
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abc", k=rng.randint(0, 1)
            )
    return sorted(texts)


@pytest.mark.parametrize("limit", [0, 2, 4])
def test_edit_distance_join_matches_brute_force(spark, limit):
    texts = generate_misspellings(limit)
    df = make_df(spark, texts, TEXTS_SCHEMA)
    expected = {
        (scope, text, other_text, distance)
        for scope, text in texts
        for other_scope, other_text in texts
        if scope == other_scope
        and (distance := edit_distance(text, other_text)) <= limit
    }
    actual_df = similarity.edit_distance_join(df, df, limit, block_rows=16)
    assert to_sorted_tuples(actual_df) == sorted(expected)


@pytest.mark.parametrize(("limit", "share"), [(2, 0.02), (4, 0.4)])
def test_edit_candidates_stay_selective_with_long_common_prefix(spark, limit, share):
    rng = random.Random(8)
    codes = {"".join(rng.choices(ascii_lowercase + digits, k=6)) for _ in range(2000)}
    texts = [(1, f"district office {code}") for code in sorted(codes)]
    join_inputs = (make_df(spark, rows, TEXTS_SCHEMA) for rows in (texts[::10], texts))
    candidates = to_sorted_tuples(similarity.edit_candidates(*join_inputs, limit))
    assert (
        len(set(candidates)) == len(candidates) < share * len(texts[::10]) * len(texts)
    )


def test_edit_candidates_stay_selective_with_small_vocabulary(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(10)]
    texts = [
        (1, f"office of {a}, {b} and {c}") for a in words for b in words for c in words
    ]
    df = make_df(spark, texts, TEXTS_SCHEMA)
    assert len(texts) <= similarity.edit_candidates(df, df, 2).count() < 20 * len(texts)


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_trigram_join_finds_each_pair_once(spark, threshold):
    texts = generate_misspellings(7) + [(1, "ababa"), (1, "babab")]
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for _, text in texts
    }
    expected = [
        (scope, *sorted([a, b]))
        for (scope, a), (other_scope, b) in combinations(texts, 2)
        if scope == other_scope
        and len(trigrams[a] & trigrams[b]) / max(len(trigrams[a] | trigrams[b]), 1)
        >= threshold
    ]
    actual_df = similarity.trigram_self_join(
        make_df(spark, texts, TEXTS_SCHEMA), threshold, block_rows=4
    )
    assert sorted(
        (scope, *sorted([a, b])) for scope, a, b, _ in to_sorted_tuples(actual_df)
    ) == sorted(expected)


def test_trigrams_are_ranked_only_for_large_scopes(spark, monkeypatch):
    df = make_df(spark, generate_misspellings(7), TEXTS_SCHEMA)
    ranked_scopes = []
    original_fn = similarity._fronts

    def record_scopes(texts_df, threshold):
        ranked_scopes.append(to_sorted_tuples(texts_df.select("scope").distinct()))
        return original_fn(texts_df, threshold)

    monkeypatch.setattr(similarity, "_fronts", record_scopes)
    expected, actual = (
        to_sorted_tuples(similarity.trigram_self_join(df, 0.5, n)) for n in (16, 1024)
    )
    assert actual == expected and {scope for scope, *_ in actual} == {1, 2}
    assert ranked_scopes == [[(1,), (2,)], [(1,)]]


def generate_graph(seed: int, nodes: int, links: int) -> list[tuple[str, str]]:
    """Generate an edge list with one long chain and a separate set of random edges."""
    rng = random.Random(seed)
    chain_edges = pairwise(f"chain {number:03}" for number in range(37))
    random_edges = {
        tuple(f"node {n}" for n in rng.sample(range(nodes), 2)) for _ in range(links)
    }
    return [*chain_edges, *sorted(random_edges)]


def distances_from(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_shortest_paths_through_chains_and_cycles(spark):
    edges = generate_graph(1, nodes=25, links=35)
    expected = [
        (start, end, hops)
        for start in {source for source, _ in edges}
        for end, hops in distances_from(start, edges).items()
    ]
    assert to_sorted_tuples(
        graph.shortest_paths(make_df(spark, edges, EDGES_SCHEMA))
    ) == sorted(expected)


def test_connected_components_merge_across_chunks(spark):
    edges = generate_graph(2, nodes=120, links=70) + [
        ("hub", f"spoke {number}") for number in range(60)
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {
        frozenset(distances_from(node, undirected_edges))
        for node, _ in undirected_edges
    }
    nodes_by_component = defaultdict(list)
    components_df = graph.connected_components(
        make_df(spark, edges, EDGES_SCHEMA), chunk_rows=6
    )
    for node, component in to_sorted_tuples(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_terminal_node_is_null_when_path_enters_cycle(spark):
    edges = generate_graph(3, nodes=2, links=0) + [
        ("tail", "x"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
    ]
    terminal_nodes = dict(
        to_sorted_tuples(graph.find_terminal_nodes(make_df(spark, edges, EDGES_SCHEMA)))
    )
    assert terminal_nodes == {
        a: "chain 036" if a.startswith("chain") else None for a, _ in edges
    }


def test_terminal_shares_sum_over_converging_paths(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "e"), ("c", "d")]
    assert to_sorted_tuples(
        graph.compute_terminal_shares(make_df(spark, edges, EDGES_SCHEMA))
    ) == [
        ("a", "d", 0.75),
        ("a", "e", 0.25),
        ("b", "d", 0.5),
        ("b", "e", 0.5),
        ("c", "d", 1.0),
    ]


def test_with_previous_value_crosses_block_boundaries(spark):
    rng = random.Random(4)
    rows = sorted(
        (rng.randint(1, 2), rng.randint(-30, 30), value) for value in range(50)
    )
    lagged_values = [None, *(a[2] if a[0] == b[0] else None for a, b in pairwise(rows))]
    df = make_df(spark, rows, "key int, position int, value int")
    actual_df = grouping.with_previous_value(
        df, ["key"], "position", "value", block_rows=4
    )
    assert to_sorted_tuples(actual_df) == [
        (*row, previous) for row, previous in zip(rows, lagged_values)
    ]


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(20).selectExpr(
        "id % 3 AS key", "id AS left_id", "30 * key AS key_rows"
    )
    right_df = spark.range(50).selectExpr(
        "id % 4 AS key", "id AS right_id", "30 * key AS key_rows"
    )
    salted_df = grouping.salted_join(
        left_df, right_df, ["key"], "right_id", block_rows=7
    )
    assert_same_rows(salted_df, left_df.join(right_df, "key").drop("key_rows"))


def test_interval_operators_match_per_period_brute_force(spark):
    rng = random.Random(5)
    intervals = [
        (rng.randint(1, 6), *rng.choices(range(24), k=2), rng.choice("abc"), 1)
        for _ in range(40)
    ]
    df = make_df(
        spark,
        intervals,
        "key int, start_period int, end_period int, label string, n int",
    )
    active_intervals = defaultdict(list)
    for key, start, end, label, _ in intervals:
        for period in range(start, end + 1):
            active_intervals[key, period].append((-start, label))

    def explode_periods(intervals_df, value_col):
        period = explode(sequence("start_period", "end_period"))
        return to_sorted_tuples(intervals_df.select("key", period, value_col))

    actual_counts = explode_periods(
        temporal.build_timeline(df, ["key"], ["n"]).filter("n > 0"), "n"
    )
    assert actual_counts == sorted(
        (*key_period, len(active)) for key_period, active in active_intervals.items()
    )
    actual_labels = explode_periods(
        temporal.resolve_overlaps_by_latest_start(df, ["key"], "label"), "label"
    )
    assert actual_labels == sorted(
        (*key_period, min(active)[1]) for key_period, active in active_intervals.items()
    )


def test_preferred_vintage_keeps_restated_row_including_nulls(spark):
    rows = [
        ledger_row("a", 1),
        ledger_row("b", 1, original="Restated", headcount=None, fte=None),
    ]
    preferred_df = preferred_vintage(make_input_df(spark, "staff_ledger", rows))
    assert to_sorted_tuples(preferred_df, "id", "headcount", "fte", "candidates") == [
        ("b", None, None, 2)
    ]


@pytest.mark.parametrize("null_keys", ["collapse", "by_name"])
def test_preferred_vintage_is_idempotent(spark, awkward_dir, null_keys):
    ledger_df = read_table(spark, awkward_dir, "staff_ledger")
    preferred_df = preferred_vintage(ledger_df, null_keys).drop("candidates")
    assert_same_rows(
        preferred_vintage(preferred_df.repartition(5), null_keys),
        preferred_df,
        ["candidates"],
    )


def test_reconcile_handles_columns_missing_from_one_side(spark):
    left_rows = [
        ("same", 1, "x"),
        (None, None, "x"),
        ("off", 1, "x"),
        ("left", 1, "x"),
        ("twice", 1, "x"),
    ]
    right_rows = [
        ("same", "1"),
        (None, None),
        ("off", None),
        ("right", "1"),
        *[("twice", "1")] * 2,
    ]
    result = reconcile(
        make_df(spark, left_rows, "key string, value int, note string"),
        make_df(spark, right_rows, "key string, value string"),
        ["key"],
    )
    assert (result.left_only_columns, result.right_only_columns) == (("note",), ())
    assert to_sorted_tuples(result.differences()) == [
        ("left", "left_only", None, None, None),
        ("off", "mismatch", "value", "1", None),
        ("right", "right_only", None, None, None),
        ("twice", "duplicate_key", None, None, None),
    ]


def test_diff_rows_counts_duplicates(spark):
    before_df = make_df(spark, [("a",), ("a",), ("a",), (None,), ("b",)], "name string")
    after_df = make_df(spark, [("a",), (None,), (None,), ("b",)], "name string")
    assert to_sorted_tuples(diff_rows(before_df, after_df)) == [
        (None, "added", 1),
        ("a", "removed", 2),
    ]
