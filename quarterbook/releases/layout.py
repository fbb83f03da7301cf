"""Detect the table in a sheet whose layout has changed and realign it to the standard layout."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    exists,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from quarterbook.conventions import STANDARD_LAYOUT, SheetLayout
from quarterbook.functions.figures import FIGURE_PATTERN
from quarterbook.functions.labels import first_matching_label
from quarterbook.functions.periods import parse_period, period_label, period_ordinal
from quarterbook.functions.text import strip_text
from quarterbook.operators.grouping import first_per_group
from quarterbook.releases.checks import layout_checks, run_checks
from quarterbook.workspace import materialize_as_table

# Patterns for publishers' variants of the two column headers, and label annotations such as "(p)".
# A header may end in a footnote number, but any extra word indicates a different measure.
HEADCOUNT_HEADER = r"(?iU)\A\s*head[\s-]*counts?[\s\d]*\z"
FTE_HEADER = (
    r"(?iU)\A\s*(?:ftes?|full[\s-]*time[\s-]*equivalents?(?:\s*\(ftes?\))?)[\s\d]*\z"
)
NOT_BLANK = r"(?U)\S"
LABEL_ANNOTATION = r"[(\[][^()\[\]]*[)\]]"


def _positions_matching(pattern: str) -> Column:
    """Return the positions of a row's cells that match `pattern`, in order."""
    return array_compact(
        transform("cells", lambda text, pos: when(text.rlike(pattern), pos))
    )


def _period_labels() -> Column:
    """Return the `period` and position (`at`) of each cell in a row that parses as a quarter."""

    def parse_label(text: Column, pos: Column) -> Column:
        period = parse_period(strip_text(regexp_replace(text, LABEL_ANNOTATION, "")))
        has_year = text.rlike("[0-9]{4} | [0-9]{4}")
        return struct(when(has_year, period).alias("period"), pos.alias("at"))

    return F.filter(
        transform("cells", parse_label), lambda label: label["period"].isNotNull()
    )


def _header_blocks(sheets: DataFrame) -> DataFrame:
    """Find each sheet's first text row, first header row and the nearest period labels above it."""

    def select_row(agg_func: Callable, condition: Column, *columns: str) -> Column:
        return agg_func(struct("row_idx", *columns), when(condition, col("row_idx")))

    parsed_rows = sheets.select(
        "release_id",
        "row_idx",
        _positions_matching(r"\p{L}").alias("texts"),
        _positions_matching(NOT_BLANK).alias("filled"),
        _period_labels().alias("periods"),
        _positions_matching(HEADCOUNT_HEADER).alias("headcounts"),
        _positions_matching(FTE_HEADER).alias("ftes"),
    )
    is_header = size("headcounts") + size("ftes") > 1
    titles_and_headers = parsed_rows.groupBy("release_id").agg(
        select_row(min_by, size("texts") > 0, "texts").alias("title"),
        select_row(min_by, is_header, "headcounts", "ftes", "filled").alias("header"),
    )
    is_above_header = isnull("header") | (col("row_idx") < col("header.row_idx"))
    return (
        titles_and_headers.join(
            parsed_rows.filter(size("periods") > 0), "release_id", "left"
        )
        .groupBy(*titles_and_headers.columns)
        .agg(select_row(max_by, is_above_header, "periods", "filled").alias("labels"))
    )


def _find_measure_cells(start: Column) -> tuple[Column, Column]:
    """Return the headcount and FTE positions under the label at `start`, each null unless unique.

    A label spans the columns up to the next label. The last label is as wide as the previous one.
    """
    next_start = array_min(F.filter("labels.filled", lambda pos: pos > start))
    previous_start = array_max(F.filter("labels.filled", lambda pos: pos < start))
    width = coalesce(next_start - start, start - previous_start)
    headcounts, ftes, non_blank = (
        F.filter(f"header.{field}", lambda pos: (pos >= start) & (pos < start + width))
        for field in ("headcounts", "ftes", "filled")
    )
    headcount, fte = (
        when(size(matches) == 1, get(matches, 0)) for matches in (headcounts, ftes)
    )
    # The only heuristic: in a two-column span, assume a blank header after headcount is FTE.
    has_blank_fte_header = (width == 2) & (headcount == start) & (size(non_blank) == 1)
    return headcount, when(has_blank_fte_header, start + 1).otherwise(fte)


def _locate_figure_cells(header_blocks: DataFrame) -> DataFrame:
    """Locate the measure columns under the new and previous period labels.

    The new quarter is the one in the manifest, falling back to the latest. The previous quarter is
    the latest before it, but never the same quarter of the prior year, which sheets include for
    comparison only.
    """
    expected_labels = F.filter(
        "labels.periods", lambda label: label["period"] == period_ordinal()
    )
    new_label = coalesce(get(expected_labels, 0), array_max("labels.periods"))
    earlier_labels = F.filter(
        "labels.periods",
        lambda label: (col("new_label.period") - label["period"]).between(1, 3),
    )
    labelled = header_blocks.withColumn("new_label", new_label).withColumn(
        "previous_label", array_max(earlier_labels)
    )
    columns = {}
    for prefix in ("new", "previous"):
        headcount, fte = _find_measure_cells(col(f"{prefix}_label.at"))
        columns[f"{prefix}_period"] = col(f"{prefix}_label.period")
        columns |= {f"{prefix}_headcount_cell": headcount, f"{prefix}_fte_cell": fte}
    return labelled.select(
        "release_id",
        "series_id",
        isnotnull(get(expected_labels, 0)).alias("period_as_listed"),
        col("title.row_idx").alias("title_row"),
        col("title.texts")[0].alias("title_cell"),
        col("labels.row_idx").alias("label_row"),
        col("header.row_idx").alias("header_row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _locate_name_cells(sheets: DataFrame) -> DataFrame:
    """Infer each sheet's name column: the most common position of the first word in data rows."""
    position_counts = (
        sheets.filter(size(_positions_matching(FIGURE_PATTERN)) > 1)
        .select(
            "release_id", get(_positions_matching(r"\p{L}{2}"), 0).alias("name_cell")
        )
        .dropna()
        .groupBy("release_id", "name_cell")
        .agg(count("*").alias("supporting_rows"))
        .withColumn("rank", -col("supporting_rows"))
    )
    return first_per_group(position_counts, ["release_id"], ["rank", "name_cell"]).drop(
        "rank"
    )


def infer_layouts(
    manifest: DataFrame, sheets: DataFrame, standard: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Infer the title, label, header, name and figure positions of each sheet in the manifest.

    Positions are inferred from cell content. `status` is "standard" if they match the standard
    layout, "moved" if all were found but any differ, and "unrecognised" if any is missing.
    `period_as_listed` indicates whether the detected quarter matches the manifest.
    """
    expected_positions = {
        "title_row": standard.title_row,
        "title_cell": 0,
        "label_row": standard.label_row,
        "header_row": standard.header_row,
        "name_cell": standard.name_cell,
        **{f"{figure}_cell": pos for figure, pos in standard.figure_cells.items()},
    }
    actual_positions = array(*expected_positions)
    status = first_matching_label(
        {
            "unrecognised": exists(actual_positions, lambda pos: pos.isNull()),
            "standard": actual_positions
            == lit(list(expected_positions.values())).cast("array<bigint>"),
        },
        otherwise="moved",
    )
    return (
        _locate_figure_cells(manifest.join(_header_blocks(sheets), "release_id"))
        .join(_locate_name_cells(sheets), "release_id", "left")
        .select(
            "release_id",
            "series_id",
            status.alias("status"),
            *expected_positions,
            "new_period",
            "previous_period",
            "period_as_listed",
            coalesce("supporting_rows", lit(0)).alias("supporting_rows"),
        )
    )


def realign_sheets(
    sheets: DataFrame, layouts: DataFrame, standard: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Rewrite each recognised sheet in the standard layout, leaving the others unchanged.

    Labels and headers are normalised to the standard text. Data rows keep their `row_idx` unless it
    collides with the standard header block. Other rows above a moved header get a negative index,
    so a release with figures there is still rejected.
    """
    width = max(standard.name_cell, *standard.figure_cells.values()) + 1

    def build_row(row_idx: Column, cells: dict[int, Column]) -> Column:
        values = (cells.get(pos, lit(None)).cast("string") for pos in range(width))
        return struct(
            row_idx.cast("bigint").alias("row_idx"), array(*values).alias("cells")
        )

    def get_cell(field: str) -> Column:
        return get("cells", col(f"{field}_cell"))

    field_positions = {"name": standard.name_cell, **standard.figure_cells}
    headers = dict(
        zip(standard.figure_cells.values(), map(lit, standard.measure_headers * 2))
    )
    labels = {
        standard.new_cell: period_label("new_period"),
        standard.previous_cell: period_label("previous_period"),
    }
    source_idx = col("row_idx")
    is_moved = col("status") == "moved"
    header_offset = source_idx - col("header_row")
    target_idx = greatest(source_idx, header_offset + standard.first_body_row - 1)
    data_row = build_row(
        when(header_offset > 0, target_idx).otherwise(header_offset),
        {pos: get_cell(field) for field, pos in field_positions.items()},
    )
    # Keep unmapped cells at the end of the row, since an NA token may appear only in those.
    mapped_positions = array(*(f"{field}_cell" for field in field_positions))
    unmapped_cells = F.filter(
        "cells", lambda _, pos: ~array_contains(mapped_positions, pos)
    )
    unchanged = struct("row_idx", "cells")
    realigned = (
        when(isnull("status"), unchanged)
        .when(
            source_idx == col("label_row"), build_row(lit(standard.label_row), labels)
        )
        .when(
            source_idx == col("header_row"),
            build_row(lit(standard.header_row), headers),
        )
        .when(~is_moved, unchanged)
        .when(
            source_idx == col("title_row"),
            build_row(lit(standard.title_row), {0: get_cell("title")}),
        )
        .otherwise(
            data_row.withField("cells", concat(data_row["cells"], unmapped_cells))
        )
    )
    sheets_with_layouts = sheets.join(
        layouts.filter("status != 'unrecognised'"), "release_id", "left"
    )
    return sheets_with_layouts.select("release_id", inline(array(realigned)))


def repair_sheets(
    manifest: DataFrame, sheets: DataFrame, standard: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Realign the sheets that fail a layout check and return them with the rest unchanged.

    The load still validates the result, so a wrong title, quarter or total is rejected as usual.
    """
    results = run_checks(manifest, sheets, layout_checks(standard), standard)
    failed_ids = materialize_as_table(
        results.filter("NOT passed").select("release_id").distinct()
    )
    failed_sheets = sheets.join(failed_ids, "release_id", "left_semi")
    realigned = realign_sheets(
        failed_sheets, infer_layouts(manifest, failed_sheets, standard), standard
    )
    return sheets.join(failed_ids, "release_id", "left_anti").union(
        materialize_as_table(realigned)
    )
