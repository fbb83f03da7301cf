"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from quarterbook.catalog import discover_queries
from quarterbook.cli import COMMANDS, main
from quarterbook.sources import tables
from quarterbook.sources.database import embedded_database, write_ledger_table
from quarterbook.sources.ledger import append_ledger
from tests.small_release import (
    REGISTER,
    ROWS_PER_RELEASE,
    entry,
    make_sheet_grid,
    ledger_row,
    release_workbook,
    sheet,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    to_sorted_tuples,
    write_inputs,
)


def test_loads_two_quarters_from_workbooks_to_report(store, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    manifest_path = tmp_path / "releases.json"
    (landing_dir / "north-1").mkdir(parents=True)
    common_args = [
        f"--inputs={write_inputs(tmp_path / 'in', organisations=REGISTER)}",
        f"--table=release_manifest={manifest_path}",
        f"--store={store.root}",
        f"--workbooks={landing_dir}",
    ]

    def write_release(quarter):
        entries = [entry(number, number) for number in range(1, quarter + 1)]
        manifest_path.write_text(json.dumps(entries, indent=2))
        (landing_dir / entries[-1]["source_file"]).write_bytes(
            release_workbook(make_sheet_grid(quarter))
        )

    write_release(1)
    main(["watch", "releases", *common_args])
    write_release(2)
    main(["load", "--dry-run", *common_args])
    assert "2025 Q1 is already loaded" in capsys.readouterr().out
    assert store.read(tables.LEDGER).count() == ROWS_PER_RELEASE

    main(["update", *common_args])
    salt_office_df = store.read(tables.REPORT).filter("organisation = 'Salt Office'")
    assert to_sorted_tuples(
        salt_office_df, "year", "quarter", "original", "headcount"
    ) == [
        (2024, 4, "Restated", 95),
        (2025, 1, "Restated", 95),
        (2025, 2, "Original", 100),
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["reload"], tables.REPLACED_SLICES),
        (["decode", "--realign"], tables.DECODED_SHEETS),
        (["publish"], tables.REPORT_CSV),
        (["refresh"], tables.REPORT_BY_QUARTER),
        (["backfill"], tables.REJECTED_HISTORY),
        (["migrate"], tables.DIFFERENCES),
        (["reresolve"], tables.RESOLVED_ROWS),
        (["deduplicate"], tables.REMOVED_COPIES),
        (["score"], tables.NAME_MATCH_MODEL),
        (["watch", "arrivals"], tables.WEEKLY_ARRIVALS),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_populates_output_table(awkward_dir, store, command, table):
    main([*command, "--inputs", awkward_dir, "--store", store.root])
    assert not store.read(table).isEmpty()


def test_reconcile_prints_summary(awkward_dir, store, capsys):
    main(["reconcile", "--inputs", awkward_dir, "--store", store.root])
    stdout = capsys.readouterr().out
    assert "mismatch in organisation_type" in stdout
    assert "Columns only in the ledger: id\n" in stdout
    assert "Columns only in the history: release_number, managed, census" in stdout


def test_export_reads_jdbc_url_from_environment(
    spark, awkward_dir, store, tmp_path, monkeypatch
):
    path_args = [
        "--inputs",
        awkward_dir,
        "--store",
        store.root,
        "--out",
        str(tmp_path / "counts"),
    ]
    with embedded_database(spark) as database:
        monkeypatch.setenv("QUARTERBOOK_JDBC_URL", database.url)
        main(["export", "figures", "--mode", "replace", *path_args])
    assert_same_rows(
        pq.read_table(tmp_path / "counts"),
        run_reference_sql("stored_quarter_counts", awkward_dir),
    )


def test_load_and_publish_support_database_backed_ledger(
    spark, store, tmp_path, monkeypatch
):
    release_tables = {
        "release_manifest": [entry(1, 1), entry(2, 2)],
        "release_sheets": sheet(1, make_sheet_grid(1)) + sheet(2, make_sheet_grid(2)),
    }
    input_dir = write_inputs(tmp_path / "in", organisations=REGISTER, **release_tables)
    path_args = ["--inputs", input_dir, "--store", store.root]
    with embedded_database(spark) as database:
        monkeypatch.setenv("QUARTERBOOK_JDBC_URL", database.url)
        existing_df = make_input_df(
            spark, "staff_ledger", [ledger_row("first quarter", 1)]
        )
        write_ledger_table(existing_df, database, "figures", "replace")
        for _ in range(2):
            main(["load", "--into-database", "figures", *path_args])
        assert database.read(spark, "figures").count() == 1 + ROWS_PER_RELEASE
        main(["publish", "--table", "staff_ledger=database:figures", *path_args])
    assert store.read(tables.REPORT).count() == ROWS_PER_RELEASE
    assert not store.snapshot().has(tables.LEDGER)


def test_named_query_writes_full_result(awkward_dir, tmp_path):
    main(
        [
            "query",
            "total_row_check",
            "--inputs",
            awkward_dir,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        pq.read_table(tmp_path / "out"),
        run_reference_sql("total_row_check", awkward_dir),
    )


@pytest.mark.parametrize(
    ("vintage", "matches"), [("Restated", True), ("x' OR '1' = '1", False)]
)
def test_parameter_binding_prevents_sql_injection(
    awkward_dir, store, tmp_path, vintage, matches
):
    query = "SELECT count(*) > 0 AS found FROM {staff_ledger} WHERE year = :y AND original = :v"
    path_args = [
        "--inputs",
        awkward_dir,
        "--store",
        store.root,
        "--out",
        str(tmp_path / "out"),
    ]
    main(["sql", query, "--param", "y=2021", "--param", f"v={vintage}", *path_args])
    assert to_sorted_tuples(pq.read_table(tmp_path / "out")) == [(matches,)]


def test_compaction_preserves_rows_in_single_directory(spark, store, capsys):
    for quarter in (1, 2, 3):
        with store.transaction() as transaction:
            append_ledger(
                transaction,
                make_input_df(spark, "staff_ledger", [ledger_row("a", quarter)]),
            )
    main(["compact", "--store", store.root, "--max-writes", "2"])
    main(["tables", "--store", store.root])
    [output_line] = capsys.readouterr().out.splitlines()
    table_name, table_dir = output_line.split("\t")
    assert table_name == "ledger" and spark.read.parquet(table_dir).count() == 3
    assert_same_rows(store.read(tables.LEDGER), store.snapshot(3).read(tables.LEDGER))


def test_missing_input_exits_with_clear_error(store, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["deduplicate", "--inputs", str(tmp_path), "--store", store.root])
    assert capsys.readouterr().err.startswith("ERROR: There is no ledger at ")
    assert store.version() == 0


def test_all_commands_and_queries_have_docstrings():
    assert all(
        function.__doc__ for function in [*COMMANDS, *discover_queries().values()]
    )
