"""Helpers for building small synthetic .xlsx files in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _links(targets: Sequence[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="r{rel_idx}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_idx, (rel_type, target) in enumerate(targets)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def build_sheet_xml(rows: Mapping[int, Sequence[str | None]]) -> str:
    """Serialize rows, keyed by zero-based `row_idx`, to XML with inline string cells."""
    return "".join(
        f'<row r="{row_idx + 1}">'
        + "".join(
            f'<c r="{chr(65 + col_idx)}{row_idx + 1}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_idx, text in enumerate(cells)
            if text is not None
        )
        + "</row>"
        for row_idx, cells in sorted(rows.items())
    )


def build_workbook(sheets: Mapping[str, str], shared_strings_xml: str = "") -> bytes:
    """Build an .xlsx workbook from each sheet's row XML and the shared strings XML."""
    sheet_list_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_idx + 1}" r:id="r{sheet_idx}"/>'
        for sheet_idx, name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"worksheets/part{9 - sheet_idx}.xml")
        for sheet_idx in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheet_list_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("sharedStrings", "/xl/strings.xml")]
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for (_, target), rows_xml in zip(targets, sheets.values()):
        sheet_data_xml = f"<sheetData>{rows_xml}</sheetData>"
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{sheet_data_xml}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
