"""Parse headers and data rows from sheets.

A sheet is stored as rows of `(release_id, row_idx, cells)`. Whole sheets are never collected: rows
are cleaned independently, and sheet-level values are computed with aggregations.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    when,
)

from quarterbook.conventions import (
    ORIGINAL,
    RESTATED,
    STANDARD_LAYOUT,
    TEXT_LIMITS,
    SheetLayout,
)
from quarterbook.functions.figures import is_storable_figure, parse_figure
from quarterbook.functions.periods import parse_period, quarter_of, year_of
from quarterbook.functions.text import (
    blank_to_null,
    remove_literals,
    replace_literals,
    strip_footnote,
    strip_text,
)
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.temporal import resolve_entity_id
from quarterbook.workspace import materialize_as_table

PERIOD_COLUMNS = ("new_period", "previous_period")


def cell(position: int) -> Column:
    """Return the cell at `position`, or null if it is out of bounds."""
    return get("cells", position)


def nullify_sentinels(text: Column, na_values: Column) -> Column:
    """Return `text`, or null if it is empty or exactly matches one of `na_values`."""
    is_sentinel = coalesce(array_contains(na_values, text), lit(False))
    return when((text != "") & ~is_sentinel, text)


def _header_cell(row_idx: int, position: int) -> Column:
    return blank_to_null(
        strip_text(F.max(when(col("row_idx") == row_idx, cell(position))))
    )


@cache
def period_cells(layout: SheetLayout) -> list[Column]:
    """Build per-sheet aggregates for `new_period` and `previous_period`, null if unparseable."""
    is_label_row = col("row_idx") == layout.label_row
    return [
        F.max(when(is_label_row, parse_period(strip_text(cell(position))))).alias(name)
        for name, position in zip(
            PERIOD_COLUMNS, (layout.new_cell, layout.previous_cell)
        )
    ]


@cache
def header_cells(layout: SheetLayout) -> list[Column]:
    """Build per-sheet aggregates for `title`, periods, four column `headers` and `first_group`."""
    name = cell(layout.name_cell)
    named_idx = when(
        (col("row_idx") >= layout.first_body_row) & (name != ""), col("row_idx")
    )
    headers = [
        _header_cell(layout.header_row, col_idx)
        for col_idx in layout.figure_cells.values()
    ]
    return [
        _header_cell(layout.title_row, 0).alias("title"),
        *period_cells(layout),
        array(*headers).alias("headers"),
        blank_to_null(strip_text(min_by(name, named_idx))).alias("first_group"),
    ]


def parse_sheet_headers(
    sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return one row per sheet with its parsed header fields, including the previous quarter."""
    return (
        sheets.groupBy("release_id")
        .agg(*header_cells(layout))
        .select(
            "release_id",
            "title",
            year_of("new_period").alias("new_year"),
            quarter_of("new_period").alias("new_quarter"),
            year_of("previous_period").alias("previous_year"),
            quarter_of("previous_period").alias("previous_quarter"),
            "headers",
            "first_group",
        )
    )


def get_dated_entries(
    manifest: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the manifest entries that have a sheet, with the two periods parsed from it."""
    periods = sheets.groupBy("release_id").agg(*period_cells(layout))
    return materialize_as_table(manifest.join(periods, "release_id"))


@cache
def _parsing_steps(layout: SheetLayout) -> tuple[dict[str, Column], ...]:
    """Return the columns that `read_rows` adds, grouped into steps in dependency order."""
    positions = {"name_cell": layout.name_cell, **layout.figure_cells}
    is_data = isnotnull("name_cell") & isnotnull("new_headcount")
    listed_name = strip_footnote("name_cell", layout.footnote_pattern)
    stripped_name = remove_literals(col("listed_name"), "name_removals")
    return (
        {
            name: nullify_sentinels(cell(idx), col("na_values"))
            for name, idx in positions.items()
        },
        {"is_data": is_data, "listed_name": when(is_data, listed_name)},
        {"organisation_name": replace_literals(stripped_name, "name_replacements")},
    )


def read_rows(
    entries: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Join each sheet row to its manifest entry and parse it using that entry's rules.

    `name_cell` and the four figures are null where the sheet has no value. `is_data` marks rows
    with a name and a new headcount, which excludes group headings and notes. Only data rows get a
    `listed_name` (footnote marker removed) and an `organisation_name` (all name rules applied).
    """
    rows = skew_splittable_join(sheets, entries, ["release_id"])
    for columns in _parsing_steps(layout):
        rows = rows.withColumns(columns)
    return rows


def extract_data_rows(
    manifest: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the data rows with cleaned names, leaving the figures as strings."""
    rows = read_rows(manifest, sheets, layout).filter("is_data")
    return rows.select(
        "release_id",
        "row_idx",
        "listed_name",
        "organisation_name",
        *layout.figure_cells,
    )


@cache
def is_storable(*figures: str) -> Column:
    """Check that `organisation_name` and the string columns in `figures` fit the ledger schema."""
    storable = length("organisation_name") <= TEXT_LIMITS["organisation_name"]
    for figure in figures:
        storable &= is_storable_figure(figure)
    return storable


def _vintage_struct(prefix: str, vintage: str) -> Column:
    columns = (
        col(f"{prefix}_{name}").alias(name) for name in ("period", "headcount", "fte")
    )
    return struct(*columns, lit(vintage).alias("original"))


def split_vintages(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Unpivot each data row into two typed ledger rows, one original and one restated.

    Each is matched to `organisations` as of its own quarter. `rows` is the output of `read_rows`
    for dated entries. The restatement is kept even if both its figures are null.
    """
    vintages = array(
        _vintage_struct("new", ORIGINAL), _vintage_struct("previous", RESTATED)
    )
    typed_rows = (
        rows.filter("is_data")
        .select(
            "series_id", "release_id", "row_idx", "organisation_name", inline(vintages)
        )
        .withColumns(
            {
                "year": year_of("period").cast("smallint"),
                "quarter": quarter_of("period").cast("tinyint"),
                "storable": is_storable("headcount", "fte"),
                "headcount": parse_figure("headcount"),
                "fte": parse_figure("fte"),
            }
        )
    )
    return resolve_entity_id(typed_rows, organisations).select(
        "series_id",
        "release_id",
        "row_idx",
        "year",
        "quarter",
        "organisation_id",
        "organisation_name",
        "headcount",
        "fte",
        "original",
        "storable",
    )


def build_vintage_rows(
    manifest: DataFrame,
    sheets: DataFrame,
    organisations: DataFrame,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Build the ledger rows for each listed sheet, whether or not it passes validation."""
    entries = get_dated_entries(manifest, sheets, layout)
    return split_vintages(read_rows(entries, sheets, layout), organisations)
