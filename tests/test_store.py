"""The store commits a job's writes atomically and never deletes existing data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from quarterbook.errors import ConcurrentWriteError
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.ledger import (
    append_ledger,
    open_store,
    replace_ledger,
    with_provenance,
)
from quarterbook.sources.schemas import LEDGER_COLUMNS
from quarterbook.sources.store import Store
from quarterbook.sources.tables import LEDGER, RESOLVED_ROWS
from tests.small_release import ledger_row
from tests.support import (
    assert_same_rows,
    make_input_df,
    to_sorted_tuples,
    write_inputs,
)


def rows(spark, **quarter_by_id):
    return make_input_df(
        spark, "staff_ledger", [ledger_row(*row) for row in quarter_by_id.items()]
    )


def ids(ledger_df):
    return "".join(row_id for (row_id,) in to_sorted_tuples(ledger_df, "id"))


def test_rows_round_trip_with_declared_types(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/a store")
    input_df = rows(spark, a=1, b=None)
    assert store.read(LEDGER).isEmpty()
    with store.transaction() as transaction:
        append_ledger(transaction, input_df)
    assert_same_rows(store.read(LEDGER).select(*LEDGER_COLUMNS), input_df)


def test_writes_are_not_visible_before_commit_or_after_failure(spark, store):
    with store.transaction() as transaction:
        append_ledger(transaction, rows(spark, a=1))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        replace_ledger(transaction, rows(spark, b=2))
        transaction.append(RESOLVED_ROWS, rows(spark, b=2))
        assert (ids(transaction.read(LEDGER)), ids(store.read(LEDGER))) == ("b", "a")
        raise KeyboardInterrupt
    assert ids(store.read(LEDGER)) == "a"
    assert not store.snapshot().has(RESOLVED_ROWS)


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as outer_transaction:
        append_ledger(outer_transaction, rows(spark, a=1))
        with store.transaction() as inner_transaction:
            append_ledger(inner_transaction, rows(spark, b=1))
    assert ids(store.read(LEDGER)) == "b"


def test_replace_partitions_preserves_other_partitions_and_source_files(
    spark, tmp_path
):
    initial_rows = [ledger_row("a", 1), ledger_row("b", 2), ledger_row("c", None)]
    input_dir = write_inputs(tmp_path / "in", staff_ledger=initial_rows)
    original_bytes = Path(input_dir, "staff_ledger.parquet").read_bytes()
    store = open_store(Inputs(spark, input_dir), str(tmp_path / "store"))
    for replacement_df in (rows(spark, d=2, e=None, f=3), rows(spark, g=3)):
        with store.transaction() as transaction:
            transaction.replace_partitions(LEDGER, with_provenance(replacement_df))
    assert [ids(store.snapshot(version).read(LEDGER)) for version in (1, 2, 3)] == [
        "abc",
        "adef",
        "adeg",
    ]
    assert Path(input_dir, "staff_ledger.parquet").read_bytes() == original_bytes


def test_sharded_update_rewrites_only_part_of_a_quarter(spark, tmp_path):
    initial_rows = [
        ledger_row(f"{series_id}", 1, series_id=series_id) for series_id in range(40)
    ]
    inputs = Inputs(spark, write_inputs(tmp_path / "in", staff_ledger=initial_rows))
    store = Store(spark, open_store(inputs, str(tmp_path / "store"), shards=8).root)
    new_rows = [
        ledger_row(f"new {n}", 1, series_id=series_id)
        for n, series_id in enumerate([1, 2, 3, 1])
    ]
    for row in new_rows:
        with store.transaction() as transaction:
            new_df = with_provenance(make_input_df(spark, "staff_ledger", [row]))
            merged_df = transaction.read_around(LEDGER, new_df).unionByName(new_df)
            assert 1 < transaction.replace_partitions(LEDGER, merged_df).count() < 20
    assert_same_rows(
        store.read(LEDGER).select(*LEDGER_COLUMNS),
        make_input_df(spark, "staff_ledger", initial_rows + new_rows),
    )


def test_appended_since_returns_new_rows_until_overwrite(spark, store):
    for batch_df in (rows(spark, a=1), rows(spark), rows(spark, b=1)):
        with store.transaction() as transaction:
            append_ledger(transaction, batch_df)
    assert store.version() == 2
    bookmark = store.snapshot(1).bookmark(LEDGER)
    assert ids(store.snapshot().appended_since(LEDGER, bookmark)) == "b"
    with store.transaction() as transaction:
        replace_ledger(transaction, rows(spark, c=1))
    assert store.snapshot().appended_since(LEDGER, bookmark) is None


def test_write_fails_when_name_exceeds_max_length(spark, store):
    invalid_df = make_input_df(
        spark, "staff_ledger", [ledger_row("a", 1, organisation_name="x" * 201)]
    )
    raises_length_error = pytest.raises(PySparkException, match="longer than 200")
    with raises_length_error, store.transaction() as transaction:
        append_ledger(transaction, invalid_df)
    assert store.version() == 0
