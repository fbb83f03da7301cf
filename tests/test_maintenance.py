"""Tests for ledger maintenance and database export."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from quarterbook.sources.database import embedded_database, write_ledger_table
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.tables import LEDGER, REMOVED_COPIES
from tests.small_release import ledger_row
from tests.support import assert_same_rows, make_input_df, to_sorted_tuples


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_jdbc_round_trip_preserves_all_values(
    spark, awkward_dir, database, monkeypatch
):
    ledger_df = Inputs(spark, awkward_dir).read("staff_ledger")
    write_ledger_table(ledger_df.repartition(3), database, "figures", "replace")
    monkeypatch.setenv("QUARTERBOOK_JDBC_URL", database.url)
    stored_df = Inputs(spark, locations={"staff_ledger": "database:figures"}).read(
        "staff_ledger"
    )
    assert_same_rows(stored_df, ledger_df)


def test_write_appends_replaces_and_rolls_back_on_failure(spark, database):
    def write_rows(mode, **quarter_by_id):
        df = make_input_df(
            spark, "staff_ledger", [ledger_row(*row) for row in quarter_by_id.items()]
        )
        write_ledger_table(df, database, "figures", mode)

    def read_stored_ids():
        return "".join(
            row_id
            for (row_id,) in to_sorted_tuples(database.read(spark, "figures"), "id")
        )

    write_rows("append", a=1)
    write_rows("append", b=2)
    assert read_stored_ids() == "ab"
    with database.connect(spark) as connection:
        connection.execute('ALTER TABLE figures ADD CHECK ("quarter" < 5)')
    with pytest.raises(Py4JJavaError):
        write_rows("replace", c=1, d=5)
    assert read_stored_ids() == "ab"
    write_rows("replace", e=1)
    assert read_stored_ids() == "e"
    with database.connect(spark) as connection:
        [table_count] = connection.first_row(
            "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        )
    assert table_count == 1


def test_task_retries_do_not_write_duplicates(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, **options):
        original_jdbc(writer, url, table, **options)
        original_jdbc(writer, url, table, "append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    df = make_input_df(spark, "staff_ledger", [ledger_row("a", 1), ledger_row("b", 1)])
    write_ledger_table(df, database, "figures", "append")
    assert to_sorted_tuples(database.read(spark, "figures"), "id") == [("a",), ("b",)]


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        write_ledger_table(
            make_input_df(spark, "staff_ledger"), database, "a; DROP TABLE b", "append"
        )
