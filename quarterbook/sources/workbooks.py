"""Parallel workbook decoding. Each file is opened on an executor to read a single sheet."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from quarterbook.functions.text import blank_to_null, snake_case
from quarterbook.operators.grouping import broadcast_if_small, repartition_across_tasks
from quarterbook.sources import xlsx
from quarterbook.sources.landing import Workbooks
from quarterbook.workspace import materialize, materialize_as_table

# Pickle the reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ROWS_PER_BATCH = 10_000
DECODED_SCHEMA = "row_idx bigint, cells array<string>, problem string"
NO_CONTENT_MESSAGE = "the file is missing or empty"


@dataclass(frozen=True)
class DecodeResult:
    """The `rows` of successfully decoded sheets, and the errors (`problems`) of failed ones.

    `problems` has the columns `source_file`, `sheet_name` and `problem`.
    """

    rows: DataFrame
    problems: DataFrame


def _decode(
    workbooks: Workbooks, requests_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emit each requested sheet's rows, then a status row with any `problem`, tagged with `keys`."""
    schema = pa.schema(
        {"row_idx": pa.int64(), "cells": pa.list_(pa.utf8()), "problem": pa.utf8()}
    )
    folder = workbooks.folder

    def decode_file(content: bytes, sheet_name: str) -> Iterator[pa.RecordBatch]:
        error = "the sheet is empty"
        try:
            for rows in batched(
                xlsx.iter_sheet_rows(content, sheet_name), ROWS_PER_BATCH
            ):
                error = None
                yield pa.record_batch([*zip(*rows), [None] * len(rows)], schema)
        except xlsx.MissingSheetError:
            error = "the workbook has no such sheet"
        except xlsx.CORRUPT_FILE_ERRORS as exc:
            error = f"the file is damaged: {exc!r}" if content else NO_CONTENT_MESSAGE
        yield pa.record_batch([[None], [None], [error]], schema)

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (file, sheet) in enumerate(
                zip(batch["file"], batch["sheet_name"])
            ):
                # Let I/O errors fail the task so they are not misreported as file corruption.
                content = folder.read(file.as_py()) if file.is_valid else b""
                for chunk in decode_file(content, sheet.as_py()):
                    for key in keys:
                        chunk = chunk.append_column(
                            key, pa.repeat(batch[key][index], len(chunk))
                        )
                    yield chunk

    key_ddl = requests_df.select(*keys).schema.toNullable().toDDL()
    repartitioned_df = repartition_across_tasks(
        requests_df.select(*keys, "file"), *keys
    )
    return repartitioned_df.mapInArrow(decode_files, f"{DECODED_SCHEMA}, {key_ddl}")


def read_sheet_grid(
    workbooks: Workbooks, requests_df: DataFrame, keys: Sequence[str]
) -> DecodeResult:
    """Decode sheets into `(*keys, row_idx, cells)`, preserving cell positions.

    Each request has identifying `keys`, a `source_file`, the corresponding `file` in `workbooks`,
    and a `sheet_name`. Only requested files are opened, and their raw bytes are never shuffled. A
    file that cannot be fully decoded produces no rows and does not affect the others.
    """
    passthrough_columns = list(dict.fromkeys([*keys, "source_file", "sheet_name"]))
    decoded_df = materialize_as_table(
        _decode(workbooks, requests_df, passthrough_columns)
    )
    failed_df = decoded_df.filter(isnotnull("problem"))
    rows_df = decoded_df.filter(isnotnull("row_idx")).select(*keys, "row_idx", "cells")
    return DecodeResult(
        rows_df.join(
            broadcast_if_small(failed_df.select(*keys)), list(keys), "left_anti"
        ),
        failed_df.select("source_file", "sheet_name", "problem"),
    )


def read_release_sheets(workbooks: Workbooks, manifest_df: DataFrame) -> DecodeResult:
    """Decode the sheet referenced by each manifest entry into the `release_sheets` schema."""
    requests_df = manifest_df.select("release_id", "source_file", "sheet_name").join(
        workbooks.receipts.select("source_file", "file"), "source_file", "left"
    )
    return read_sheet_grid(workbooks, requests_df, ["release_id"])


def normalise_headers(headers: str, renames: Mapping[str, str]) -> Column:
    """Convert an array of headers to snake_case column names, then apply `renames`."""

    def to_column_name(header: Column) -> Column:
        name = snake_case(header)
        return coalesce(*(when(name == old, new) for old, new in renames.items()), name)

    return transform(headers, to_column_name)


def _header_problem(columns: Sequence[str]) -> Column:
    """Build an error listing `columns` missing or duplicated in the `names` array; null if none."""

    def format_error(prefix: str, invalid_columns: Column) -> Column:
        return concat(lit(prefix), blank_to_null(array_join(invalid_columns, ", ")))

    def count_occurrences(column: Column) -> Column:
        return size(F.filter("names", lambda name: name == column))

    required = lit(list(columns))
    missing = format_error("missing columns: ", array_except(required, "names"))
    duplicated = format_error(
        "doubled columns: ",
        F.filter(required, lambda name: count_occurrences(name) > 1),
    )
    return blank_to_null(concat_ws("; ", missing, duplicated))


def read_sheet_table(
    workbooks: Workbooks,
    sheet_name: str,
    columns: Sequence[str],
    renames: Mapping[str, str] | None = None,
) -> DecodeResult:
    """Read a sheet with a header row from every workbook, resolving `columns` by header name.

    Output rows have `series_id`, `source_file`, `row_idx` and `columns`. Any column order and extra
    columns are allowed, but a file is rejected unless each required column appears exactly once.
    """
    requests_df = workbooks.receipts.select(
        "file", "source_file", "series_id", lit(sheet_name).alias("sheet_name")
    )
    grid = read_sheet_grid(workbooks, requests_df, ["source_file"])
    header = any_value(when(col("row_idx") == 0, col("cells")), True)
    missing_series_error = when(isnull("series_id"), "the file belongs to no series")
    layouts_df = materialize(
        grid.rows.groupBy("source_file")
        .agg(coalesce(header, array()).alias("header"))
        .join(requests_df, "source_file")
        .withColumn("names", normalise_headers("header", renames or {}))
        .select(
            "source_file",
            "series_id",
            "sheet_name",
            coalesce(missing_series_error, _header_problem(columns)).alias("problem"),
            transform(
                lit(list(columns)),
                lambda name: array_position("names", name).cast("int") - 1,
            ).alias("positions"),
        )
    )
    exprs = [
        f"get(cells, positions[{index}]) AS `{name}`"
        for index, name in enumerate(columns)
    ]
    valid_df = grid.rows.filter("row_idx > 0").join(
        layouts_df.filter(isnull("problem")), "source_file"
    )
    rejected_df = layouts_df.filter(isnotnull("problem")).select(*grid.problems.columns)
    return DecodeResult(
        materialize(valid_df.selectExpr("series_id", "source_file", "row_idx", *exprs)),
        grid.problems.unionByName(rejected_df),
    )
