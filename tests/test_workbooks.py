"""Workbooks in a landing directory are parsed into cells for loading into the ledger."""

from collections import defaultdict
from quarterbook.plans import queries
from quarterbook.sources import xlsx
from quarterbook.sources.inputs import read_table
from quarterbook.sources.landing import land_workbooks, read_landing
from quarterbook.sources.workbooks import read_release_sheets
from tests.small_release import entry, make_sheet_grid, release_workbook
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_table,
    to_sorted_tuples,
)
from tests.workbook_builder import build_sheet_xml, build_workbook


def test_parses_all_cell_types():
    shared_strings_xml = (
        '<si><t xml:space="preserve"> Salt &amp; Pans\xa0</t></si>'
        "<si><r><t>Office</t></r><r><rPr/><t>2</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
        '<row><c><v>12.0</v></c><c t="e"><v>#N/A</v></c><c><f>A3*2</f><v>24</v></c></row>'
        '<row r="7"><c r="A7" s="1"/><c r="B7"><f>A1</f></c></row>'
        '<row r="8"><c t="str"><f>A1</f><v>text</v></c><c t="b"><v>1</v></c></row>'
        '<row r="9"><c r="AA9" t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c></row>'
    )
    assert list(
        xlsx.iter_sheet_rows(
            build_workbook({"Other": "", "Data": rows_xml}, shared_strings_xml), "Data"
        )
    ) == [
        (1, [None, " Salt & Pans\xa0", "Office2"]),
        (2, ["12.0", None, "24"]),
        (7, ["text", "TRUE"]),
        (8, [None] * 26 + ["a\rb_x000D_"]),
    ]


def test_sheets_round_trip_through_workbook(awkward_dir):
    rows_by_release = defaultdict(dict)
    for row in read_input_table(awkward_dir, "release_sheets").to_pylist():
        rows_by_release[row["release_id"]][row["row_idx"]] = row["cells"]
    for rows in rows_by_release.values():
        parsed_rows = dict(
            xlsx.iter_sheet_rows(
                build_workbook({"Data": build_sheet_xml(rows)}), "Data"
            )
        )
        actual_cells, expected_cells = (
            {
                (row_idx, col_idx): text
                for row_idx in sheet
                for col_idx, text in enumerate(sheet[row_idx])
                if text
            }
            for sheet in (parsed_rows, rows)
        )
        assert actual_cells == expected_cells


def test_unreadable_files_are_reported_without_failing_the_job(spark, tmp_path):
    valid_workbook = release_workbook(make_sheet_grid(1))
    # Every workbook except the first is deliberately invalid.
    contents = [
        valid_workbook,
        valid_workbook[:-200],
        b"",
        build_workbook({"Table 8": build_sheet_xml(make_sheet_grid(1))}),
        build_workbook({"Table 9": build_sheet_xml(make_sheet_grid(1)) + "<row"}),
        build_workbook({"Table 9": ""}),
    ]
    entries = [entry(release_id, 1) for release_id in range(len(contents) + 1)]
    (tmp_path / "north-1").mkdir()
    for manifest_entry, content in zip(entries, contents):
        (tmp_path / manifest_entry["source_file"]).write_bytes(content)
    workbooks = read_landing(spark, str(tmp_path))
    decoded = read_release_sheets(
        workbooks, make_input_df(spark, "release_manifest", entries)
    )
    assert to_sorted_tuples(decoded.rows) == [
        (0, row_idx, cells) for row_idx, cells in make_sheet_grid(1).items()
    ]
    assert [
        problem.split(":")[0] for _, _, problem in to_sorted_tuples(decoded.problems)
    ] == [
        "the file is damaged",
        "the file is missing or empty",
        "the workbook has no such sheet",
        "the file is damaged",
        "the sheet is empty",
        "the file is missing or empty",
    ]
    assert set(to_sorted_tuples(workbooks.receipts, "series_id")) == {(1,)}


def test_only_manifest_files_are_opened_and_truncated_sheet_yields_no_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("quarterbook.sources.workbooks.ROWS_PER_BATCH", 2)
    # The second workbook's sheet XML is deliberately truncated after its last row.
    contents = [
        release_workbook(make_sheet_grid(1)),
        build_workbook({"Table 9": build_sheet_xml(make_sheet_grid(1)) + "<row"}),
        b"x",
    ]
    *manifest_entries, unlisted_entry = entries = [
        entry(release_id, 1) for release_id in range(3)
    ]
    (tmp_path / "north-1").mkdir()
    for file_entry, content in zip(entries, contents):
        (tmp_path / file_entry["source_file"]).write_bytes(content)
    workbooks = read_landing(spark, str(tmp_path))
    (tmp_path / unlisted_entry["source_file"]).unlink()
    decoded = read_release_sheets(
        workbooks, make_input_df(spark, "release_manifest", manifest_entries)
    )
    assert workbooks.receipts.count() == 3
    assert to_sorted_tuples(decoded.rows) == [
        (0, row_idx, cells) for row_idx, cells in make_sheet_grid(1).items()
    ]


def test_all_files_are_written_inside_landing_dir(spark, awkward_dir, tmp_path):
    archive_df = read_table(spark, awkward_dir, "workbook_files")
    workbooks = read_landing(
        spark, land_workbooks(archive_df, str(tmp_path / "landing"))
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]
    receipts = workbooks.receipts.toArrow().to_pylist()
    restored_rows = [
        receipt | {"content": workbooks.folder.read(receipt["file"])}
        for receipt in receipts
    ]
    assert_same_rows(make_input_df(spark, "workbook_files", restored_rows), archive_df)
