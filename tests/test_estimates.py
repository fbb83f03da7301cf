"""Tests that compare approximate aggregations with exact results."""

from collections import defaultdict

import pytest

from quarterbook.analytics import estimates, queries
from quarterbook.history.queries import approx_history_profile
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    run_sql,
    read_input_table,
    to_sorted_tuples,
)


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        """
        SELECT year, quarter, count(*) AS n_rows, count(DISTINCT organisation_id) AS bodies,
            count(DISTINCT (series_id, organisation_name)) AS names
        FROM staff_ledger WHERE year IS NOT NULL AND quarter BETWEEN 1 AND 4
        GROUP BY ROLLUP (year, quarter)
        """,
        data_dir,
    )
    assert to_sorted_tuples(queries.approx_distinct_organisations(spark, data_dir)) == [
        (*exact_values, close_to(n_orgs), close_to(n_names))
        for *exact_values, n_orgs, n_names in to_sorted_tuples(exact)
    ]


def test_large_sketches_merge_without_double_counting(spark):
    def make_ledger(start, end):
        return spark.range(start, end).selectExpr(
            "2025 AS year",
            "id % 4 + 1 AS quarter",
            "id % 7 AS series_id",
            "string(id) AS organisation_id",
            "string(id div 7) AS organisation_name",
        )

    single_pass_df = estimates.estimate_distinct_counts(
        estimates.build_quarterly_sketches(make_ledger(0, 200_000))
    )
    first_df, second_df = (
        estimates.build_quarterly_sketches(make_ledger(n, n + 150_000))
        for n in (0, 50_000)
    )
    assert_same_rows(
        estimates.estimate_distinct_counts(first_df.union(second_df)),
        single_pass_df,
        ["n_rows"],
    )
    for _, _, n_rows, n_orgs, n_names in to_sorted_tuples(single_pass_df):
        assert (n_orgs, n_names) == (close_to(n_rows), close_to(n_rows))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    org_types = dict(
        to_sorted_tuples(read_input_table(data_dir, "organisations"), "id", "type")
    )
    sizes = defaultdict(list)
    fte_rows = to_sorted_tuples(
        run_reference_sql("best_known", data_dir),
        "fte",
        "organisation_id",
        "year",
        "quarter",
    )
    for fte, org_id, *period in fte_rows:
        if fte is not None:
            sizes[org_types.get(org_id), *period].append(fte)
    actual = to_sorted_tuples(queries.approx_size_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        group: len(s) for group, s in sizes.items()
    }
    for row in actual:
        sorted_sizes, n = sizes[row[:3]], row[3]
        for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = [rank for rank, size in enumerate(sorted_sizes, 1) if size == value]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1


def test_approx_history_profile_is_within_tolerance(spark, data_dir):
    exact = run_sql(
        r"""
        SELECT column_name, count(*) FILTER (coalesce(text, '') = '') AS blanks,
            count(*) FILTER (text IN ('-', '..', 'N/A')) AS na_tokens, count(value) AS present,
            count(*) FILTER (regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) AS numbers,
            max(length(value))::INT AS max_length, count(DISTINCT value) AS distinct_values
        FROM (
            SELECT *, if(text IN ('', '-', '..', 'N/A'), NULL, text) AS value
            FROM collated_history
            UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE series_id)))
        )
        GROUP BY column_name
        """,
        data_dir,
    )
    assert to_sorted_tuples(approx_history_profile(spark, data_dir)) == [
        (*exact_values, close_to(n_distinct))
        for *exact_values, n_distinct in to_sorted_tuples(exact)
    ]
