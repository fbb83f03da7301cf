"""Read the cells of one .xlsx sheet as strings. Runs on executors as part of the workbook job."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

# The .xlsx format's column limit per sheet.
MAX_COLUMNS = 16_384

# The format's escape sequence for characters that XML cannot represent, such as "_x000D_".
ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9A-Fa-f]{4})_")

# Exceptions raised by the zip, XML and number parsers on truncated, corrupt or non-workbook files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

Cells = list[str | None]


class MissingSheetError(LookupError):
    """Raised when a valid workbook has no sheet with the requested name."""


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                yield element
                element.clear()


def _related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both ID and last type URI segment."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _find_sheet_relationship(
    archive: zipfile.ZipFile, workbook_part: str, sheet_name: str
) -> str:
    for sheet in _iter_elements(archive, workbook_part, "sheet"):
        attributes = {_local_name(key): value for key, value in sheet.attrib.items()}
        if attributes["name"] == sheet_name:
            return attributes["id"]
    raise MissingSheetError(sheet_name)


def _parse_string_item(item: ElementTree.Element) -> str:
    """Concatenate and unescape a string item's text runs, excluding phonetic hints."""
    text = "".join(
        node.text or "" for node in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _parse_string_item(child)
        if tag == "v" and child.text and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return (
                ("FALSE", "TRUE")[int(child.text)] if cell_type == "b" else child.text
            )
    return None


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    column_number = reduce(
        lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0
    )
    if not 0 < column_number <= MAX_COLUMNS:
        raise ValueError(f"No such cell: {address}")
    return column_number - 1


def iter_sheet_rows(content: bytes, sheet_name: str) -> Iterator[tuple[int, Cells]]:
    """Yield `(row_idx, cells)` for each non-empty row, from column A to its last non-empty cell.

    Numbers are returned as their stored text, and formulas as their cached result. Missing, empty
    and error cells are None.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _related_parts(archive, "")["officeDocument"]
        parts = _related_parts(archive, workbook_part)
        sheet_part = parts[_find_sheet_relationship(archive, workbook_part, sheet_name)]
        items = (
            _iter_elements(archive, parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = [_parse_string_item(item) for item in items]
        row_number, seen_row_numbers = 0, set()
        for row in _iter_elements(archive, sheet_part, "row"):
            row_number = int(row.get("r", row_number + 1))
            if row_number in seen_row_numbers:
                raise ValueError(f"Row {row_number} occurs twice")
            seen_row_numbers.add(row_number)
            col_idx, values = -1, {}
            for cell in row:
                col_idx = (
                    _column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else col_idx + 1
                )
                if value := _parse_cell_value(cell, shared_strings):
                    values[col_idx] = value
            if values:
                yield row_number - 1, [
                    values.get(position) for position in range(max(values) + 1)
                ]
