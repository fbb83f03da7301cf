"""Exactly-once processing of streaming micro-batches into a store."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarterbook.errors import ConcurrentWriteError
from quarterbook.sources.files import file_stream
from quarterbook.sources.store import Store, Table, Transaction
from quarterbook.sources.tables import LEDGER

logger = logging.getLogger(__name__)

BatchJob = Callable[[Transaction, DataFrame], object]


def _retry_on_conflict(store: Store, work: Callable[[Transaction], None]) -> None:
    """Run `work` in a transaction, retrying on the latest snapshot after each write conflict."""
    while True:
        try:
            with store.transaction() as transaction:
                return work(transaction)
        except ConcurrentWriteError as error:
            logger.info("Repeating a batch: %s", error)


def apply_once(
    store: Store, stream_id: str, batch_id: int, batch: DataFrame, job: BatchJob
) -> None:
    """Run `job` on `batch`, unless the batch is already committed to the store.

    Spark replays the last batch after a restart. The batch id is committed atomically with the
    job's writes, so a replay is skipped before the job could mistake it for a duplicate load.
    """

    def apply_if_new(transaction: Transaction) -> None:
        if transaction.marks.get(stream_id, -1) < batch_id:
            job(transaction, batch)
            transaction.marks[stream_id] = batch_id

    _retry_on_conflict(store, apply_if_new)


def _start_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store.root}/_streams/{name}")


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `job` on each micro-batch of `stream`, resuming from the checkpoint for `name`.

    The query stops once it has caught up, unless given a trigger `interval` such as "5 minutes".
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, and batch ids restart with a new checkpoint.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        target = Store(batch.sparkSession, store.root, store.shards)
        apply_once(target, f"{name}:{query_id}", batch_id, batch, job)

    return _start_query(stream, store, name, process_batch, interval)


def stream_ledger_changes(
    stream: DataFrame | None,
    store: Store,
    derived_tables: Sequence[Table],
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream ledger rows to a `job` that maintains `derived_tables`.

    If `stream` is None, each commit to the store triggers the job with the newly appended ledger
    rows. If rows were also deleted, the derived tables are rebuilt from the full ledger.
    """
    if stream is not None:
        return start_stream(stream, store, derived_tables[0].name, job, interval)
    name = f"{derived_tables[0].name}_of_ledger"

    def apply_ledger_changes(transaction: Transaction) -> None:
        last_bookmark = transaction.marks.get(name)
        current_bookmark = transaction.bookmark(LEDGER)
        if last_bookmark == current_bookmark:
            return
        appended = (
            None
            if last_bookmark is None
            else transaction.appended_since(LEDGER, last_bookmark)
        )
        if appended is None:
            transaction.clear(*derived_tables)
        job(transaction, transaction.read(LEDGER) if appended is None else appended)
        transaction.marks[name] = current_bookmark

    def process_batch(commits: DataFrame, _: int) -> None:
        _retry_on_conflict(
            Store(commits.sparkSession, store.root, store.shards), apply_ledger_changes
        )

    commits = file_stream(store.spark, "value string", None).text(store.commit_folder)
    return _start_query(commits, store, name, process_batch, interval)
