"""Helpers for building input tables and comparing results."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.definitions import sql_definition
from quarterbook.sources.schemas import INPUT_SCHEMAS

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table `name`; omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Build a DataFrame from `rows` with the schema of input table `name`."""
    return spark.createDataFrame(
        make_input_table(name, rows), StructType.fromDDL(INPUT_SCHEMAS[name])
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_table(data_dir: str, name: str) -> pa.Table:
    """Read input table `name` with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(text: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL `text` in DuckDB against the input tables; `overrides` replaces or adds tables."""
    with duckdb.connect() as connection:
        tables = {
            name: read_input_table(data_dir, name)
            for name in INPUT_SCHEMAS
            if name in text
        }
        for name, table in (tables | overrides).items():
            connection.register("given", table)
            connection.execute(f"CREATE TABLE {name} AS FROM given")
        return connection.sql(text).to_arrow_table()


def run_reference_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the reference SQL definition `name` in DuckDB."""
    return run_sql(sql_definition(name), data_dir, **overrides)


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        rows, key=lambda row: [_sort_key(v) for v in row if not isinstance(v, float)]
    )


def _sort_key(value: object) -> tuple:
    return (0, value) if isinstance(value, int) else (1, str(value))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore_cols: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match in any order, excluding `ignore_cols`."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_types, expected_types = (
        {f.name: f.type for f in table.schema if f.name not in ignore_cols}
        for table in (actual_table, expected_table)
    )
    assert actual_types == expected_types
    actual_rows = to_sorted_tuples(actual_table, *actual_types)
    expected_rows = to_sorted_tuples(expected_table, *actual_types)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_unique_uuids(table: pa.Table) -> None:
    """Assert that every `id` is a valid, unique UUID."""
    ids = table["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(UUID_PATTERN, value) for value in ids)
