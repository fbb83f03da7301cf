"""Reference implementations of the workbook jobs that process files sequentially without Spark."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_uppercase
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa

from quarterbook.sources.schemas import HISTORY_COLUMNS
from tests.support import make_input_table, read_input_table

COLUMN_NAMES = [
    first + last for first in ("", *ascii_uppercase) for last in ascii_uppercase
]


def _text(node: minidom.Element, tag: str) -> str:
    parts = (
        x
        for x in node.getElementsByTagNameNS("*", tag)
        if x.parentNode.localName != "rPh"
    )
    text = "".join(child.data for part in parts for child in part.childNodes)
    return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def _iter_cells(content: bytes, sheet_name: str) -> Iterator[tuple[int, int, str]]:
    """Yield (row, column, text) for each cell, independently of the library's reader."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(suffix: str, tag: str) -> list[minidom.Element]:
        parts = (
            archive.read(name) for name in archive.namelist() if name.endswith(suffix)
        )
        return [
            x
            for part in parts
            for x in minidom.parseString(part).getElementsByTagNameNS("*", tag)
        ]

    def build_lookup(suffix: str, tag: str, key: str, value: str) -> dict[str, str]:
        return {
            x.getAttribute(key): x.getAttribute(value)
            for x in find_elements(suffix, tag)
        }

    relationship_id = build_lookup("book.xml", "sheet", "name", "r:id")[sheet_name]
    targets = build_lookup("book.xml.rels", "Relationship", "Id", "Target")
    shared_strings = [_text(item, "t") for item in find_elements("trings.xml", "si")]
    row_idx = -1
    for row in find_elements(targets[relationship_id].lstrip("/"), "row"):
        row_idx = int(row.getAttribute("r") or row_idx + 2) - 1
        col_idx = -1
        for cell in row.getElementsByTagNameNS("*", "c"):
            letters = cell.getAttribute("r").rstrip("0123456789")
            col_idx = COLUMN_NAMES.index(letters) if letters else col_idx + 1
            cell_type = cell.getAttribute("t")
            text = _text(cell, "v") + _text(cell, "t")
            yield row_idx, col_idx, (
                shared_strings[int(text)]
                if cell_type == "s"
                else "" if cell_type == "e" else text
            )


def _rows(content: bytes, sheet_name: str) -> dict[int, list]:
    rows = defaultdict(list)
    try:
        for row_idx, col_idx, text in _iter_cells(content, sheet_name):
            if text:
                rows[row_idx] += [None] * (col_idx - len(rows[row_idx])) + [text]
    except (zipfile.BadZipFile, ExpatError, KeyError):
        return {}
    return dict(rows)


def decoded_sheets(data_dir: str) -> pa.Table:
    """Build the expected `release_sheets` table from the workbooks in the release manifest."""
    files = read_input_table(data_dir, "workbook_files").to_pylist()
    contents = {file["source_file"]: file["content"] for file in files}
    rows = [
        {"release_id": entry["release_id"], "row_idx": row_idx, "cells": cells}
        for entry in read_input_table(data_dir, "release_manifest").to_pylist()
        for row_idx, cells in _rows(
            contents.get(entry["source_file"], b""), entry["sheet_name"]
        ).items()
    ]
    return make_input_table("release_sheets", rows)


def decoded_history(data_dir: str) -> pa.Table:
    """Build the expected `collated_history` table from the history workbooks."""
    history = []
    for file in read_input_table(data_dir, "workbook_files").to_pylist():
        rows = (
            _rows(file["content"], "Data.Collated") if file["kind"] == "history" else {}
        )
        headers = [
            "_".join(re.findall("[a-z0-9]+", (text or "").lower()))
            for text in rows.pop(0, [])
        ]
        headers = [
            "department_or_agency" if "executive_agency" in name else name
            for name in headers
        ]
        if all(headers.count(column) == 1 for column in HISTORY_COLUMNS):
            history += [
                dict(zip(headers, row), series_id=file["series_id"])
                for row in rows.values()
            ]
    return make_input_table("collated_history", history)
