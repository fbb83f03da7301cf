"""One-off runs of the streaming queries on a folder of input tables.

Each function streams all available data into a new store and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources import tables
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.landing import land_workbooks
from quarterbook.sources.ledger import create_empty_store, create_store_from_ledger
from quarterbook.sources.schemas import LEDGER_COLUMNS
from quarterbook.streaming import arrivals, figures, releases


def ingest_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load releases as their manifest entries arrive, and return the full ledger."""
    inputs = Inputs.of(spark, data_dir)
    store = create_store_from_ledger(inputs)
    releases.stream_releases(
        inputs.stream("release_manifest"), inputs, store
    ).awaitTermination()
    return store.read(tables.LEDGER).select(*LEDGER_COLUMNS)


def ingest_workbook_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream release workbooks from a landing folder, and return each file's load status."""
    inputs = Inputs.of(spark, data_dir)
    store = create_store_from_ledger(inputs)
    landing_folder = land_workbooks(
        inputs.read("workbook_files").filter("kind = 'release'")
    )
    releases.stream_workbooks(landing_folder, inputs, store).awaitTermination()
    return store.read(tables.FILE_LOG)


def stream_preferred_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return the preferred row per organisation and quarter."""
    store = create_empty_store(spark)
    ledger_stream = Inputs.of(spark, data_dir).stream("staff_ledger")
    figures.stream_preferred_vintage(ledger_stream, store).awaitTermination()
    return store.read(tables.CURRENT_FIGURES)


def stream_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return staff totals per group and quarter."""
    store = create_empty_store(spark)
    inputs = Inputs.of(spark, data_dir)
    figures.stream_group_totals(
        inputs.stream("staff_ledger"), inputs, store
    ).awaitTermination()
    return store.read(tables.GROUP_TOTALS).drop("version")


def stream_revision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and return the original-restatement pairs whose figures differ."""
    store = create_empty_store(spark)
    ledger_stream = Inputs.of(spark, data_dir).stream("staff_ledger")
    figures.stream_revision_pairs(ledger_stream, store).awaitTermination()
    return store.read(tables.REVISION_PAIRS)


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workbooks and return weekly counts of files, bytes, series and duplicate downloads."""
    store = create_empty_store(spark)
    files = Inputs.of(spark, data_dir).stream("workbook_files")
    arrivals.stream_weekly_arrivals(files, store).awaitTermination()
    return store.read(tables.WEEKLY_ARRIVALS)
