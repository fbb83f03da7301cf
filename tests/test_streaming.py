"""Streams produce the same result regardless of batch boundaries, restarts and replays."""

import os
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from quarterbook.sources import tables
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.landing import land_workbooks
from quarterbook.sources.ledger import append_ledger, create_store_from_ledger
from quarterbook.streaming import arrivals, batches, figures, queries, releases
from tests.small_release import (
    REGISTER,
    entry,
    make_sheet_grid,
    ledger_row,
    release_workbook,
)
from tests.support import (
    assert_unique_uuids,
    run_reference_sql,
    make_input_df,
    make_input_table,
    read_input_table,
    to_sorted_tuples,
    write_inputs,
)


def split_into_batches(rows: list, num_batches: int) -> list[list]:
    return [
        rows[len(rows) * n // num_batches : len(rows) * (n + 1) // num_batches]
        for n in range(num_batches)
    ]


def deliver(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_input_table(table_name, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


def crash_before_checkpoint_commit(start_stream, monkeypatch):
    """Run a stream that fails right after the store commit, so Spark will replay the batch."""
    original_apply_once = batches.apply_once

    def apply_then_fail(*args):
        original_apply_once(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(batches, "apply_once", apply_then_fail)
        start_stream().awaitTermination()


STREAMS = {
    "preferred_rows": (
        "staff_ledger",
        figures.stream_preferred_vintage,
        tables.CURRENT_FIGURES,
    ),
    "group_totals": ("staff_ledger", figures.stream_group_totals, tables.GROUP_TOTALS),
    "revision_pairs": (
        "staff_ledger",
        figures.stream_revision_pairs,
        tables.REVISION_PAIRS,
    ),
    "weekly_arrivals": (
        "workbook_files",
        arrivals.stream_weekly_arrivals,
        tables.WEEKLY_ARRIVALS,
    ),
}


def test_stream_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_revision_pairs(spark, str(tmp_path))


def test_release_stream_returns_full_ledger(spark, sample_dir):
    ledger = queries.ingest_release_stream(spark, sample_dir).toArrow()
    initial_ledger = read_input_table(sample_dir, "staff_ledger")
    columns = ledger.column_names[1:]
    expected = to_sorted_tuples(initial_ledger, *columns) + to_sorted_tuples(
        run_reference_sql("backlog_rows", sample_dir), *columns
    )
    assert Counter(to_sorted_tuples(ledger, *columns)) == Counter(expected)
    assert set(to_sorted_tuples(initial_ledger)) < set(to_sorted_tuples(ledger))
    assert_unique_uuids(ledger)


def files_in_arrival_order(data_dir: str) -> list[dict]:
    files = read_input_table(data_dir, "workbook_files").to_pylist()
    return sorted(files, key=lambda file: (file["received_at"], file["source_file"]))


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_receipt_order_determines_loaded_release_for_any_batch_size(
    spark, tmp_path, files_per_batch
):
    entries = [entry(release_id, 2) for release_id in (1, 2, 3)]
    files = [
        manifest_entry
        | {"kind": "release", "received_at": datetime(2025, 9, day)}
        | {
            "content": release_workbook(
                make_sheet_grid(2, 100 * manifest_entry["release_id"])
            )
        }
        for manifest_entry, day in zip(entries, (9, 1, 1))
    ]
    landing_dir = land_workbooks(
        make_input_df(spark, "workbook_files", files), str(tmp_path / "landing")
    )
    for manifest_entry, mtime in zip(entries, (1e9, 1.2e9, 1.1e9)):
        os.utime(Path(landing_dir, manifest_entry["source_file"]), (mtime, mtime))
    input_dir = write_inputs(
        tmp_path / "in", organisations=REGISTER, release_manifest=entries
    )
    store = create_store_from_ledger(inputs := Inputs(spark, input_dir))
    releases.stream_workbooks(
        landing_dir, inputs, store, None, files_per_batch
    ).awaitTermination()
    file_log = to_sorted_tuples(store.read(tables.FILE_LOG), "release_id", "status")
    assert file_log == [(1, "already_loaded"), (2, "loaded"), (3, "already_loaded")]
    salt_office_df = store.read(tables.LEDGER).filter("organisation_id = 'salt'")
    assert to_sorted_tuples(salt_office_df, "original", "headcount") == [
        ("Original", 200),
        ("Restated", 95),
    ]


def test_empty_file_without_receipt_is_logged(spark, tmp_path):
    manifest_entry = entry(1, 2)
    landing_dir = tmp_path / "landing"
    (landing_dir / "north-1").mkdir(parents=True)
    (landing_dir / manifest_entry["source_file"]).touch()
    inputs = Inputs(
        spark, write_inputs(tmp_path / "in", release_manifest=[manifest_entry])
    )
    store = create_store_from_ledger(inputs)
    releases.stream_workbooks(str(landing_dir), inputs, store).awaitTermination()
    assert to_sorted_tuples(store.read(tables.FILE_LOG)) == [
        (manifest_entry["source_file"], 1, 1, "unreadable", 0, 0)
    ]
    assert to_sorted_tuples(store.read(tables.REFUSED_FILES), "problem") == [
        ("the file is missing or empty",)
    ]


def test_batch_writes_only_changed_rows(spark, store):
    spells_df = make_input_df(
        spark, "group_spells", [{"organisation_id": "salt", "group_id": "pans"}]
    )
    initial_rows = [ledger_row(f"row {n}", 1, series_id=n) for n in range(50)]
    incremental_rows = [
        ledger_row("new", 1, original="Restated", headcount=70),
        ledger_row("too late", 1),
    ]
    for batch in (initial_rows, incremental_rows):
        previous_snapshot = store.snapshot()
        with store.transaction() as transaction:
            figures.update_group_totals(
                transaction, make_input_df(spark, "staff_ledger", batch), spells_df
            )
    for table in (tables.COUNTED_FIGURES, tables.GROUP_TOTALS):
        appended_df = store.snapshot().appended_since(
            table, previous_snapshot.bookmark(table)
        )
        assert to_sorted_tuples(appended_df, "series_id", "headcount") == [(1, 70)]
        assert Counter(to_sorted_tuples(store.read(table), "headcount")) == {
            (50,): 49,
            (70,): 1,
        }


def test_batch_is_retried_if_another_stream_commits_first(spark, store):
    batch_df, concurrent_df = (
        make_input_df(spark, "staff_ledger", [ledger_row(row_id, 1)]) for row_id in "ab"
    )

    def append_with_concurrent_commit(transaction, df):
        append_ledger(transaction, df)
        batches.apply_once(store, "other", 0, concurrent_df, append_ledger)

    batches.apply_once(store, "this", 0, batch_df, append_with_concurrent_commit)
    assert to_sorted_tuples(store.read(tables.LEDGER), "id") == [("a",), ("b",)]
