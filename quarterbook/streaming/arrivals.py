"""Weekly statistics on incoming workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, trunc
from pyspark.sql.streaming import StreamingQuery

from quarterbook.operators.grouping import (
    semi_join,
    first_per_group,
    filter_new_rows,
    batch_range_predicate,
)
from quarterbook.sources.store import Store, Transaction
from quarterbook.sources.tables import FILE_FINGERPRINTS, WEEKLY_ARRIVALS
from quarterbook.streaming.batches import start_stream
from quarterbook.workspace import materialize

WEEK_KEYS = ["kind", "week_start"]
SERIES_WEEK_KEYS = ["series_id", *WEEK_KEYS]
DOWNLOAD_DEDUP_KEYS = ["series_id", "size", "digest"]
COUNT_COLUMNS = ("n_files", "n_bytes", "n_series", "repeats")


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with its size and SHA-256, and add its week start (Monday)."""
    return files.withColumns(
        {
            "week_start": trunc(col("received_at").cast("date"), "week"),
            "size": length("content"),
            "digest": sha2("content", 256),
        }
    ).drop("content")


def _first_downloads(files: DataFrame, repeats: int) -> DataFrame:
    earliest = first_per_group(
        files, DOWNLOAD_DEDUP_KEYS, ["received_at", "source_file"]
    )
    return earliest.select(*WEEK_KEYS, lit(repeats).alias("repeats"))


def update_weekly_arrivals(transaction: Transaction, files: DataFrame) -> None:
    """Incrementally update the weekly counts with `files`.

    Among files with the same content, all but the earliest received count as duplicates. A
    late-arriving file can displace one already counted as the earliest, so the earliest is
    recomputed for every affected fingerprint. Fingerprints are stored sorted by series, so a batch
    can skip data outside its series range.
    """
    existing = transaction.read(FILE_FINGERPRINTS).filter(
        batch_range_predicate(files, "series_id")
    )
    unseen = filter_new_rows(
        materialize(fingerprint_files(files)), existing, ["source_file"]
    )
    appended = transaction.append(FILE_FINGERPRINTS, unseen)
    existing_matches = semi_join(
        existing, appended.select(*DOWNLOAD_DEDUP_KEYS).distinct()
    )
    new_series_weeks = filter_new_rows(
        appended.select(*SERIES_WEEK_KEYS).distinct(), existing, SERIES_WEEK_KEYS
    )
    deltas = [
        appended.selectExpr(
            *WEEK_KEYS, "1 AS n_files", "size AS n_bytes", "1 AS repeats"
        ),
        new_series_weeks.selectExpr(*WEEK_KEYS, "1 AS n_series"),
        _first_downloads(existing_matches, repeats=1),
        _first_downloads(existing_matches.unionByName(appended), repeats=-1),
    ]
    weekly = transaction.read(WEEKLY_ARRIVALS)
    for delta in deltas:
        weekly = weekly.unionByName(delta, allowMissingColumns=True)
    totals = weekly.groupBy(*WEEK_KEYS).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )
    transaction.replace(WEEKLY_ARRIVALS, totals)


def stream_weekly_arrivals(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `weekly_arrivals` table from a stream of `workbook_files` rows."""
    return start_stream(
        files, store, "weekly_arrivals", update_weekly_arrivals, interval
    )
