"""Test data builders for a minimal synthetic series, so each release takes one line to define."""

from tests.workbook_builder import build_sheet_xml, build_workbook

REGISTER = [
    {"id": "salt", "series_id": 1, "name": "Salt Office", "type": "Agency"},
    {"id": "total", "series_id": 1, "name": "Total employment", "type": "Total"},
]
ROWS_PER_RELEASE = 6


def entry(release_id: int, quarter: int, **overrides) -> dict:
    """Build a release manifest entry for `quarter` of 2025, using `release_id` as its index."""
    return {
        "release_id": release_id,
        "series_id": 1,
        "entry_idx": release_id,
        "year": 2025,
        "quarter": quarter,
        "source_file": f"north-1/release {release_id}.xlsx",
        "sheet_name": "Table 9",
        "expected_title": "Staff by body",
        "expected_first_group": "Salt group",
        "na_values": [".."],
        "name_removals": ["(excluding pans)"],
        "name_replacements": [{"old_text": "Bureau", "new_text": "Office"}],
    } | overrides


def make_sheet_grid(quarter: int, headcount: int = 100) -> dict[int, list]:
    """Build a valid sheet grid for `quarter` of 2025, with three data rows."""
    previous_label = f"2025 Q{quarter - 1}" if quarter > 1 else "December 2024"
    return {
        0: ["Staff by body 1"],
        2: [None, None, f"Q{quarter} 2025", None, previous_label],
        3: [None, None, *["Headcount", "Full Time Equivalent"] * 2],
        5: ["Salt group"],
        6: ["Salt Bureau (excluding pans) 2", None, str(headcount), "90.7", "95", "85"],
        8: ["New Board", None, "10", "5", "..", ".."],
        9: ["Closed Board", None, "..", "..", "15", "10"],
        10: ["Total employment", None, "110", "95", "110", "95"],
        11: ["2 A footnote."],
    }


def sheet(release_id: int, grid: dict[int, list]) -> list[dict]:
    """Convert `grid` to records for the `release_sheets` table."""
    return [
        {"release_id": release_id, "row_idx": idx, "cells": cells}
        for idx, cells in grid.items()
    ]


def release_workbook(grid: dict[int, list]) -> bytes:
    """Serialise `grid` as an XLSX workbook."""
    return build_workbook({"Contents": "", "Table 9": build_sheet_xml(grid)})


def ledger_row(row_id: str, quarter: int | None, **overrides) -> dict:
    """Build a Salt Office ledger row for `quarter` of 2025."""
    return {
        "id": row_id,
        "series_id": 1,
        "year": 2025,
        "quarter": quarter,
        "organisation_id": "salt",
        "organisation_name": "Salt Office",
        "headcount": 50,
        "fte": 45,
        "original": "Original",
    } | overrides
