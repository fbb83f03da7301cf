"""Trial runs of the jobs on a directory of input tables.

Each runs the full job, including writes, in a new store under the session's shared directory, so
the inputs are never modified. To persist a store across runs, use the CLI or call the jobs directly.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import STANDARD_LAYOUT, SheetLayout
from quarterbook.history import comparison
from quarterbook.plans import withdraw
from quarterbook.releases.admission import select_latest_releases
from quarterbook.releases.layout import repair_sheets
from quarterbook.sources.database import Database, trial_database
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.landing import Workbooks, land_workbooks, read_landing
from quarterbook.sources.ledger import (
    DatabaseLedger,
    create_empty_store,
    create_store_from_ledger,
)
from quarterbook.sources.schemas import LEDGER_COLUMNS
from quarterbook.sources.tables import (
    DECODED_SHEETS,
    DIFFERENCE_COUNTS,
    DIFFERENCES,
    LEDGER,
)
from quarterbook.workspace import materialize


def _select_with_provenance(df: DataFrame, *provenance_columns: str) -> DataFrame:
    return df.select(*LEDGER_COLUMNS[:2], *provenance_columns, *LEDGER_COLUMNS[2:])


def _read_releases(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read("release_manifest"), inputs.read("release_sheets")


def _unpack_and_read_workbooks(archive: DataFrame) -> Workbooks:
    return read_landing(archive.sparkSession, land_workbooks(archive))


def withdraw_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete each series' latest load from the ledger and return the deleted rows."""
    with create_store_from_ledger(
        Inputs.of(spark, data_dir)
    ).transaction() as transaction:
        return withdraw.withdraw_loads(transaction, "latest")
