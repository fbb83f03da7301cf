"""All commands share one ledger, in a store or a database, across load rollbacks and reloads."""

import json

import pyarrow.parquet as pq
import pytest

from quarterbook.cli import main
from quarterbook.plans import queries
from quarterbook.sources import tables
from quarterbook.sources.database import embedded_database
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.schemas import HISTORY_COLUMNS
from tests.small_release import REGISTER, entry, make_sheet_grid, ledger_row, sheet
from tests.support import (
    assert_same_rows,
    make_input_df,
    to_sorted_tuples,
    write_inputs,
)

HISTORY_ROW = dict.fromkeys(HISTORY_COLUMNS, "-") | {
    "series_id": 1,
    "year": "2024",
    "quarter": "3",
    "organisation": "Salt Office",
    "headcount": "80",
    "original": "Original",
}


@pytest.fixture
def folder(tmp_path):
    return write_inputs(
        tmp_path / "in",
        staff_ledger=[ledger_row("held", 1)],
        collated_history=[HISTORY_ROW],
        organisations=REGISTER,
        release_manifest=[entry(1, 2)],
        release_sheets=sheet(1, make_sheet_grid(2)),
    )


@pytest.fixture
def run(folder, store):
    return lambda *args: main([*args, "--inputs", folder, "--store", store.root])


@pytest.fixture
def database(spark, monkeypatch):
    with embedded_database(spark) as db:
        monkeypatch.setenv("QUARTERBOOK_JDBC_URL", db.url)
        yield db


def salt(df, name_col="organisation_name"):
    return to_sorted_tuples(
        df.filter(f"{name_col} = 'Salt Office'"), "year", "quarter", "headcount"
    )


def test_queries_and_streams_reflect_loads_and_withdrawals(spark, run, store, tmp_path):
    def run_figures_stream():
        run("watch", "figures")
        return salt(store.read(tables.CURRENT_FIGURES))

    run("load")
    run("query", "preferred_vintage", "--out", str(tmp_path / "out"))
    expected = [(2025, 1, 95), (2025, 2, 100)]
    assert (
        salt(spark.read.parquet(str(tmp_path / "out")))
        == run_figures_stream()
        == expected
    )
    for _ in range(2):
        run("withdraw", "wrong file")
    assert to_sorted_tuples(store.read(tables.LEDGER), "id") == [("held",)]
    assert run_figures_stream() == [(2025, 1, 50)]
    run("load")
    assert run_figures_stream() == expected


def test_ledger_override_is_used_by_publish_and_rejected_by_load(
    run, store, tmp_path, capsys
):
    override_dir = write_inputs(
        tmp_path / "other", staff_ledger=[ledger_row("named", 4)]
    )
    override_arg = f"--table=staff_ledger={override_dir}/staff_ledger.parquet"
    run("backfill")
    run("publish", override_arg)
    assert to_sorted_tuples(store.read(tables.REPORT), "id") == [("named",)]
    with pytest.raises(SystemExit):
        run("load", override_arg)
    assert "would be ignored" in capsys.readouterr().err


def test_publish_does_not_overwrite_unrelated_data(run, folder):
    with pytest.raises(SystemExit):
        run("publish", "--out", f"{folder}/organisations.parquet")
    assert pq.read_table(f"{folder}/organisations.parquet").num_rows == len(REGISTER)


def test_reads_history_from_catalog_jdbc_and_json(spark, database, tmp_path):
    history_df = make_input_df(spark, "collated_history", [HISTORY_ROW] * 2)
    history_df.createOrReplaceTempView("kept_by_hand")
    history_df.write.jdbc(database.url, "kept_by_hand")
    (tmp_path / "history.json").write_text(json.dumps([HISTORY_ROW] * 2))
    for location in (
        "table:kept_by_hand",
        "database:kept_by_hand",
        f"{tmp_path}/history.json",
    ):
        actual_df = Inputs(spark, None, {"collated_history": location}).read_history()
        assert_same_rows(actual_df, history_df, ["source_file", "row_idx"])
        assert len(set(to_sorted_tuples(actual_df, "source_file", "row_idx"))) == 2


def test_layout_footnotes_and_id_case_sensitivity_are_configurable(store, tmp_path):
    rows = {
        row_idx: [cells[0], *cells[2:]] for row_idx, cells in make_sheet_grid(2).items()
    }
    rows[6][0], rows[8][0] = "Salt Bureau (excluding pans)*", "Board 21"
    folder = write_inputs(
        tmp_path / "in",
        organisations=[REGISTER[0] | {"id": "SALT"}, REGISTER[1]],
        core_flags=[{"organisation_id": "Salt", "is_core_department": 1}],
        release_manifest=[entry(1, 2)],
        release_sheets=sheet(1, rows),
    )
    layout = json.dumps({"new_cell": 1, "previous_cell": 3, "footnote_pattern": r"\*$"})
    options = ["--layout", layout, "--ignore-id-case"]
    main(["update", *options, "--inputs", folder, "--store", store.root])
    report_df = store.read(tables.REPORT).filter("quarter = 2")
    assert to_sorted_tuples(
        report_df, "organisation", "core_department", "headcount"
    ) == [
        ("Board 21", "N", 10),
        ("Salt Office", "Y", 100),
        ("Total employment", "N", 110),
    ]
