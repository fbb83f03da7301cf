"""Writers for the ledger, the table that holds every vintage of every loaded figure."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quarterbook.conventions import TEXT_LIMITS
from quarterbook.errors import SetupError
from quarterbook.operators.columns import enforce_schema
from quarterbook.operators.grouping import batch_range_predicate
from quarterbook.sources.database import Database, write_ledger_table
from quarterbook.sources.inputs import Inputs, location_kind
from quarterbook.sources.schemas import LEDGER_SCHEMA
from quarterbook.sources.store import Derivation, Store, Transaction
from quarterbook.sources.tables import LEDGER, PROVENANCE_SCHEMA
from quarterbook.workspace import materialize_as_table, new_run_folder

# Key in `marks` for the location of the ledger that a store was initialised from.
STARTED_FROM = "started_from"


def with_provenance(rows: DataFrame) -> DataFrame:
    """Add any missing provenance columns to `rows` as nulls."""
    types = dict(field.split() for field in PROVENANCE_SCHEMA.split(", "))
    missing = {
        name: lit(None).cast(types[name]) for name in types if name not in rows.columns
    }
    return rows.withColumns(missing)


def _enforce_ledger_schema(rows: DataFrame) -> DataFrame:
    return enforce_schema(
        with_provenance(rows), StructType.fromDDL(LEDGER.schema), TEXT_LIMITS
    )


def append_ledger(transaction: Transaction, rows: DataFrame) -> DataFrame:
    """Append `rows` to the ledger, enforcing types and lengths, and return the stored rows."""
    return transaction.append(LEDGER, _enforce_ledger_schema(rows))


def replace_ledger(
    transaction: Transaction, rows: DataFrame, rederive: Derivation | None = None
) -> DataFrame:
    """Overwrite the ledger with `rows`, enforcing types and lengths, and return the stored rows."""
    return transaction.replace(LEDGER, _enforce_ledger_schema(rows), rederive)


@dataclass(frozen=True)
class StoredLedger:
    """A ledger backed by a store, used as a target for loads and backfills."""

    transaction: Transaction

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read all ledger rows for the series and quarters in `rows`. May return extra rows."""
        return self.transaction.look_up(LEDGER, rows)

    def append(self, rows: DataFrame) -> DataFrame:
        """Atomically append `rows` and return them."""
        return append_ledger(self.transaction, rows)

    def replace(self, rows: DataFrame, rederive: Derivation | None = None) -> DataFrame:
        """Atomically overwrite the ledger with `rows` and return them.

        Columns that `rederive` can recompute are not shuffled.
        """
        return replace_ledger(self.transaction, rows, rederive)


@dataclass(frozen=True)
class DatabaseLedger:
    """A ledger backed by a SQL database table. The first write creates the table."""

    database: Database
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        return self.database.fetch(spark, self.table, LEDGER_SCHEMA)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read ledger rows in the series and year ranges of `rows`, using predicate pushdown."""
        spark = rows.sparkSession
        if not self.database.has_table(spark, self.table):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        ledger_df = self.database.read(spark, self.table, split_by="series_id")
        return ledger_df.filter(batch_range_predicate(rows, "series_id", "year"))

    def append(self, rows: DataFrame) -> DataFrame:
        """Atomically append `rows` and return them."""
        return self._write(rows, "append")

    def replace(self, rows: DataFrame, rederive: Derivation | None = None) -> DataFrame:
        """Atomically overwrite the ledger with `rows` and return them.

        `rederive` is ignored because the rows are not repartitioned here.
        """
        return self._write(rows, "replace")

    def _write(self, rows: DataFrame, mode: Literal["append", "replace"]) -> DataFrame:
        rows = materialize_as_table(rows)
        write_ledger_table(rows, self.database, self.table, mode)
        return rows


Ledger = StoredLedger | DatabaseLedger


def open_store(inputs: Inputs, root: str, shards: int = 1) -> Store:
    """Open the store at `root`, initialising its ledger from the `staff_ledger` input if absent.

    A Parquet ledger is read in place and is never copied or modified. Raises `SetupError` if the
    store already has a ledger and a different one is configured.
    """
    store = Store(inputs.spark, root, shards)
    configured_location = inputs.locations.get("staff_ledger")
    with store.transaction() as transaction:
        if not transaction.has(LEDGER):
            location = transaction.marks[STARTED_FROM] = inputs.location("staff_ledger")
            if location_kind(location) == "parquet" and not inputs.ignore_id_case:
                transaction.adopt(LEDGER, location)
            else:
                replace_ledger(transaction, inputs.read("staff_ledger"))
        elif configured_location not in (None, transaction.marks.get(STARTED_FROM)):
            raise SetupError(
                f"The store has a ledger of its own, so {configured_location} would be ignored"
            )
    return store


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared folder."""
    return Store(spark, new_run_folder(spark, "store"))


def create_store_from_ledger(inputs: Inputs) -> Store:
    """Create a store in the shared folder with a writable copy of the input ledger."""
    return open_store(inputs, new_run_folder(inputs.spark, "store"))
