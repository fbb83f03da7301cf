"""Tests for validating and loading releases."""

import logging

from quarterbook.conventions import SheetLayout
from quarterbook.plans import queries
from quarterbook.releases.layout import infer_layouts
from quarterbook.releases.sheets import extract_data_rows
from quarterbook.sources.tables import LEDGER
from tests.small_release import entry, make_sheet_grid, sheet
from tests.support import make_input_df, to_sorted_tuples


def releases(spark, *release_specs):
    """Build the manifest and sheet DataFrames from `(entry, grid)` pairs."""
    rows = [
        row
        for manifest_entry, grid in release_specs
        for row in sheet(manifest_entry["release_id"], grid)
    ]
    manifest_df = make_input_df(
        spark,
        "release_manifest",
        [manifest_entry for manifest_entry, _ in release_specs],
    )
    return manifest_df, make_input_df(spark, "release_sheets", rows)


def moved(grid, row_offset, column_order):
    """Return `grid` with its table shifted down by `row_offset` and its columns reordered."""
    shifted_rows = {
        row_idx
        + row_offset: [
            cells[c] if c is not None and c < len(cells) else None for c in column_order
        ]
        for row_idx, cells in grid.items()
        if row_idx > 0
    }
    return {0: grid[0], 1: ["Provisional edition"]} | shifted_rows


def test_infer_layouts_matches_measures_only_under_their_quarter_header(spark):
    period_labels = [
        "Q2 2024",
        None,
        None,
        "Q2 2025",
        "",
        None,
        "Change",
        None,
        None,
        "Q1 2025",
    ]
    grid = {
        0: ["Staff by body"],
        4: period_labels,
        5: [None, "persons"],
        6: [*["FTE", "Vacancies", "\xa0HEADCOUNT\n"] * 4, "Body"],
        8: [*map(str, range(12)), "Salt Office"],
    }
    invalid_grid = grid | {4: [*period_labels[:-1], "last time"]}
    layouts_df = infer_layouts(
        *releases(spark, (entry(1, 2), grid), (entry(2, 2), invalid_grid))
    )
    cell_cols = [f"{field}_cell" for field in ("name", *SheetLayout().figure_cells)]
    assert to_sorted_tuples(layouts_df, "status", *cell_cols) == [
        ("moved", 12, 5, 3, 11, 9),
        ("unrecognised", 12, 5, 3, None, None),
    ]
