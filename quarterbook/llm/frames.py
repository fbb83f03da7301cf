"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.llm.arrays import batch_slices
from quarterbook.workspace import materialize_as_table

# Bytes of text processed at a time. This and the longest single text bound a task's memory use.
CHUNK_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"
# Number of keys a task buffers before emitting partial counts to the shuffle.
COUNTED_KEYS = 3_000_000
# Row limit for broadcasting a narrow lookup table, which avoids shuffling the texts.
MAX_BROADCAST_ROWS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless it is already configured, and return `df`.

    A task holds several off-heap copies of a batch, and text data fills the default 64 MB.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_SIZE)
    return df


def text_chunks(batches: Batches, target_bytes: int = CHUNK_BYTES) -> Batches:
    """Split `batches` at row boundaries into chunks with about `target_bytes` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in batch_slices(sizes, target_bytes):
            yield batch[row_slice]


def map_texts(
    docs: DataFrame, work: Callable[[pa.RecordBatch], Sequence], result_schema: str
) -> DataFrame:
    """Replace `text` with the `result_schema` columns, computed by calling `work` on each chunk."""
    passthrough = docs.drop("text").schema
    added = StructType.fromDDL(result_schema)
    names = passthrough.names
    fields = to_arrow_schema(added)

    def map_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            results = {
                f.name: pa.array(column, f.type)
                for f, column in zip(fields, work(chunk))
            }
            yield pa.record_batch({name: chunk[name] for name in names} | results)

    return limit_arrow_batch_size(docs).mapInArrow(
        map_batches, StructType(passthrough.fields + added.fields)
    )


def _repeated_or_sampled(
    keys: np.ndarray, counts: np.ndarray, thinning: int
) -> np.ndarray:
    """Return a mask that selects all repeated keys and one in `thinning` of the rest.

    The sampling offset depends on all `keys`, so it varies by task but is stable across retries.
    """
    mask = counts > 1
    mask[int(keys.sum()) % thinning :: thinning] = True
    return mask


def count_keys(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray | pa.Array],
    key_type: str,
    thinning: int = 1,
) -> DataFrame:
    """Return `(key, count)` for the keys `extract_keys` finds, pre-aggregating within each task.

    Counts are exact unless `thinning` is above 1, which is intended for hashed keys. Each task then
    emits only one in `thinning` of its singleton keys, so most unique keys are never shuffled.
    Each sampled singleton after a key's first is weighted by `thinning`. A frequent key therefore
    gets a reasonable estimate even if no single task sees it twice.
    """

    def aggregate_buffer(buffer: list) -> pa.RecordBatch:
        if key_type == "string":
            keys, counts = pc.value_counts(pa.chunked_array(buffer)).flatten()
        else:
            keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        key_counts = pa.record_batch({"key": keys, "count": counts})
        if thinning == 1:
            return key_counts
        return key_counts.filter(_repeated_or_sampled(keys, counts, thinning))

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for chunk in text_chunks(batches):
            buffer.append(extract_keys(chunk["text"]))
            if sum(map(len, buffer)) >= COUNTED_KEYS:
                yield aggregate_buffer(buffer)
                buffer = []
        if buffer:
            yield aggregate_buffer(buffer)

    partial_counts = (
        limit_arrow_batch_size(docs)
        .select("text")
        .mapInArrow(count_partition, f"key {key_type}, count long")
    )
    total = F.sum("count")
    if thinning > 1:
        total += (thinning - 1) * greatest(count_if(col("count") == 1) - 1, lit(0))
    return partial_counts.groupBy("key").agg(total.alias("count"))


def count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return a low `count` cutoff met by at most `max_rows` rows, using a histogram, not a sort."""
    buckets = (
        counts.groupBy(floor(8 * log2("count")))
        .agg(F.max("count").alias("highest"), count("*").alias("rows"))
        .collect()
    )
    cumulative_rows = 0
    for bucket in sorted(buckets, key=lambda bucket: -bucket.highest):
        cumulative_rows += bucket.rows
        if cumulative_rows > max_rows:
            return bucket.highest + 1
    return 1


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `keys`.

    Rows are prefiltered so that only slightly more than `max_rows` are gathered in a single task.
    """
    sample_key = uniform(*keys)
    fraction = (1.2 * max_rows + 50) / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add unique row ids as column `name`, and materialize so that retries cannot change them."""
    return materialize_as_table(df.withColumn(name, monotonically_increasing_id()))


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, adding a broadcast hint if it is small enough."""
    lookup = materialize_as_table(df)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def select_with_text_hash(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text_hash`, `text` and `columns`. The hash disambiguates duplicate ids."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), "text", *columns)


def join_documents(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `other` on `doc_id` (null-safe) and `text_hash`."""
    lookup = materialize_lookup(other)
    conditions = [
        docs["doc_id"].eqNullSafe(lookup.doc_id),
        xxhash64(docs["text"]) == lookup.text_hash,
    ]
    joined = docs.join(lookup, conditions, how)
    return joined.drop(lookup.doc_id, lookup.text_hash) if how == "inner" else joined


def select_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return `(doc_id, label)` for documents whose binary (0 or 1) labels in `column` all agree."""
    label = col(column).cast("int")
    return (
        labels.where(label.isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
