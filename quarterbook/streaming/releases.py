"""Streaming ingestion of releases, triggered by new manifest entries or workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from quarterbook.conventions import STANDARD_LAYOUT, SheetLayout
from quarterbook.operators.grouping import (
    null_safe_join,
    filter_new_rows,
    batch_range_predicate,
)
from quarterbook.plans.load import decode_releases, load_releases
from quarterbook.releases.admission import select_latest_releases
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.landing import Workbooks, read_landing, watch_landing
from quarterbook.sources.store import Store, Transaction
from quarterbook.sources.tables import FILE_LOG
from quarterbook.streaming.batches import start_stream
from quarterbook.workspace import materialize

ARRIVAL_ORDER = ("received_at", "source_file")


def stream_releases(
    manifest_stream: DataFrame,
    inputs: Inputs,
    store: Store,
    interval: str | None = None,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Load each release when its entry arrives in `manifest_stream`.

    Sheets and organisations are re-read for every batch, so they may grow while the stream runs.
    """

    def load_batch(transaction: Transaction, manifest: DataFrame) -> None:
        sheets = inputs.read("release_sheets").filter(
            batch_range_predicate(manifest, "release_id")
        )
        organisations = inputs.read("organisations").filter(
            batch_range_predicate(manifest, "series_id")
        )
        load_releases(transaction, manifest, sheets, organisations, layout=layout)

    return start_stream(manifest_stream, store, "releases", load_batch, interval)


def load_arrivals(
    transaction: Transaction,
    workbooks: Workbooks,
    manifest: DataFrame,
    organisations: DataFrame,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> None:
    """Load the release workbooks that are not yet in the file log, in arrival order.

    Each is logged as "unlisted", "unreadable", "invalid", "already_loaded" or "loaded".
    """
    file_keys = ["series_id", "source_file"]
    series_filter = batch_range_predicate(workbooks.receipts, "series_id") | isnull(
        "series_id"
    )
    file_log, manifest, organisations = (
        table.filter(series_filter)
        for table in (transaction.read(FILE_LOG), manifest, organisations)
    )
    new_files = filter_new_rows(
        workbooks.of_kind("release").receipts, file_log, ["source_file"]
    )
    latest_entries = select_latest_releases(
        manifest.filter(isnotnull("source_file")), per=file_keys
    )
    files = materialize(new_files.join(latest_entries, file_keys, "left"))
    entries = files.filter(isnotnull("release_id"))
    sheets = decode_releases(transaction, Workbooks(entries, workbooks.folder), entries)
    tables = (entries, sheets, organisations)
    load_log = load_releases(
        transaction, *tables, order=ARRIVAL_ORDER, layout=layout
    ).log
    listed = load_log.replace("no_sheet", "unreadable", "status").withColumns(
        {
            "appended_rows": col("original_rows") + col("restated_rows"),
            "unresolved_rows": col("unresolved_rows") + col("unresolved_restated_rows"),
        }
    )
    unlisted = files.filter(isnull("release_id")).selectExpr(
        *file_keys,
        "release_id",
        "'unlisted' AS status",
        "0 AS appended_rows",
        "0 AS unresolved_rows"
    )
    transaction.append(FILE_LOG, listed.select(*unlisted.columns).unionByName(unlisted))


def _select_files_to_load(landed: Workbooks, discovered_files: DataFrame) -> Workbooks:
    """Select `discovered_files`, all files received earlier in their series, and all empty files.

    Spark discovers files by modification time and skips empty ones, so its batches cannot
    determine the load order.
    """
    arrival_key = struct(*ARRIVAL_ORDER)
    batch = landed.receipts.join(discovered_files, "file", "left_semi")
    latest_per_series = batch.groupBy("series_id").agg(
        F.max(arrival_key).alias("latest")
    )
    joined = null_safe_join(landed.receipts, latest_per_series, ["series_id"], "left")
    files_to_load = joined.filter((arrival_key <= col("latest")) | (col("size") == 0))
    return Workbooks(materialize(files_to_load.drop("latest")), landed.folder)


def stream_workbooks(
    landing_folder: str,
    inputs: Inputs,
    store: Store,
    interval: str | None = None,
    files_per_batch: int | None = None,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Watch `landing_folder` and load each release workbook exactly once as it arrives.

    Landed files load in the order they were received, regardless of micro-batch boundaries.
    """

    def load_batch(transaction: Transaction, discovered_files: DataFrame) -> None:
        manifest = inputs.read("release_manifest")
        organisations = inputs.read("organisations")
        workbooks = _select_files_to_load(
            read_landing(discovered_files.sparkSession, landing_folder),
            discovered_files,
        )
        load_arrivals(transaction, workbooks, manifest, organisations, layout)

    files = watch_landing(inputs.spark, landing_folder, files_per_batch)
    return start_stream(files, store, "workbooks", load_batch, interval)
