"""Locate the input tables and read them with their declared schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower, monotonically_increasing_id
from pyspark.sql.types import StructType

from quarterbook.errors import SetupError
from quarterbook.operators.columns import enforce_schema, require_columns
from quarterbook.sources.database import Database
from quarterbook.sources.files import FileSystem, file_stream
from quarterbook.sources.schemas import HISTORY_COLUMNS, INPUT_SCHEMAS
from quarterbook.sources.store import Store
from quarterbook.sources.tables import LEDGER
from quarterbook.workspace import materialize_as_table

# Organisation id columns, by table.
ORGANISATION_ID_COLUMNS = {
    "staff_ledger": ("organisation_id",),
    "organisations": ("id",),
    "core_flags": ("organisation_id",),
    "group_spells": ("organisation_id", "group_id"),
    "latest_successors": ("organisation_id",),
    "organisation_links": ("predecessor_id", "successor_id"),
    "name_reviews": ("organisation_id",),
}


def location_kind(
    location: str,
) -> Literal["table", "database", "store", "json", "parquet"]:
    """Return the source type of `location`.

    - `table:NAME`: a table in Spark's catalog.
    - `database:NAME`: a table or view in the SQL database configured in the environment.
    - `store:FOLDER`: the ledger of a store.
    - a path ending in `.json`: a JSON array of records, useful for a manually maintained manifest.
    - any other path: Parquet.
    """
    prefix = location.partition(":")[0]
    if ":" in location and prefix in ("table", "database", "store"):
        return prefix
    return "json" if location.endswith(".json") else "parquet"


def scan_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read any supported `location` with the columns and types of `schema`."""
    name = location.partition(":")[2]
    match location_kind(location):
        case "parquet":
            return spark.read.schema(schema).parquet(location)
        case "json":
            return spark.read.schema(schema).json(
                location, multiLine=True, mode="FAILFAST"
            )
        case "table":
            return enforce_schema(spark.table(name), StructType.fromDDL(schema))
        case "store":
            return enforce_schema(
                Store(spark, name).read(LEDGER), StructType.fromDDL(schema)
            )
        case "database":
            return Database.from_environment().fetch(spark, name, schema)


def query_source(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Run a parameterized SQL query, binding `{name}` from `tables` and `:name` from `parameters`.

    Parameters are bound as values after parsing, which prevents SQL injection.
    """
    return spark.sql(text, args=dict(parameters or {}), **tables)


@dataclass(frozen=True)
class Inputs:
    """The input tables, read from `<folder>/<name>.parquet` unless overridden in `locations`.

    Databases often return uppercase UUIDs; set `ignore_id_case` to match ids case-insensitively.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    ignore_id_case: bool = False

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Inputs") -> "Inputs":
        """Coerce `source` to `Inputs`, so that any query accepts either a directory or `Inputs`."""
        return source if isinstance(source, Inputs) else cls(spark, source)

    def location(self, name: str) -> str:
        """Resolve the location of the table `name`."""
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise SetupError(f"No location was given for the table {name}")
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table `name` with its declared schema."""
        df = scan_table(self.spark, self.location(name), INPUT_SCHEMAS[name])
        return self.with_comparable_ids(df, name)

    def with_comparable_ids(
        self, df: DataFrame, name: str = "staff_ledger"
    ) -> DataFrame:
        """Lowercase the organisation id columns of the table `name` if `ignore_id_case` is set."""
        id_cols = ORGANISATION_ID_COLUMNS.get(name, ()) if self.ignore_id_case else ()
        return (
            df.withColumns({column: lower(column) for column in id_cols})
            if id_cols
            else df
        )

    def read_history(self) -> DataFrame:
        """Read `collated_history`, adding `source_file` and `row_idx` to identify each row.

        A declared schema would read a missing column as nulls, so files are validated first.
        """
        location = self.location("collated_history")
        columns = ["series_id", *HISTORY_COLUMNS]
        source_type = location_kind(location)
        history = self.read("collated_history")
        if source_type in ("parquet", "json"):
            require_columns(
                self.spark.read.load(location, source_type, multiLine=True), columns
            )
        if source_type == "parquet":
            lineage_cols = (
                "_metadata.file_path AS source_file",
                "_metadata.row_index AS row_idx",
            )
            return history.selectExpr("*", *lineage_cols)
        lineage_cols = {
            "source_file": lit(location),
            "row_idx": monotonically_increasing_id(),
        }
        return materialize_as_table(history.withColumns(lineage_cols))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the Parquet table `name` as a stream of existing and newly arriving files."""
        location = self.location(name)
        reader = file_stream(self.spark, INPUT_SCHEMAS[name], files_per_batch)
        if FileSystem(self.spark, location).is_file(location):
            # File streams need a directory or glob, so wrap the file name in braces to form a glob.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        return self.with_comparable_ids(reader.parquet(location), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir`."""
    return Inputs.of(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
