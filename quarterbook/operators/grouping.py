"""Aggregations and joins that tolerate data skew.

A window would send all rows of a hot key to one task. These operators instead use partial
aggregation before the shuffle, or split the key into blocks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quarterbook.workspace import materialize_as_table

# Number of rows of a single key that a task processes as one block.
BLOCK_ROWS = 2048

# Join pairs needed to justify a salt bucket, and buckets per task needed to balance a hot key.
BLOCK_PAIRS = 20_000
BLOCKS_PER_TASK = 32

# Maximum number of key hashes to broadcast. Broadcasting avoids shuffling the full rows.
MAX_BROADCAST_HASHES = 2_000_000


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row of each group by `order_by`, along with any extra `aggregates`."""
    other_columns = [
        column for column in df.columns if column not in {*keys, *order_by}
    ]
    first_row = F.min(struct(*order_by, *other_columns)).alias("_first")
    grouped_df = df.groupBy(*keys).agg(first_row, *aggregates)
    return grouped_df.select(*keys, "_first.*", *grouped_df.columns[len(keys) + 1 :])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full shuffle parallelism, even for few rows, as each is costly to process."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows; otherwise return it unchanged."""
    return broadcast(df) if df.offset(max_rows).isEmpty() else df


def skew_splittable_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` so that adaptive query execution (AQE) can split a hot key of `df`.

    AQE splits a skewed partition only if neither input nor the downstream operator shares the
    join's partitioning, so an adjacent aggregation or window on the same keys prevents it. Adding
    a hash of the keys to the join key gives the join a distinct partitioning. A small `lookup_df`
    is still broadcast.
    """
    key_hash = expr(f"xxhash64({', '.join(f'string({key})' for key in keys)})")
    left_df, right_df = (
        side.withColumn("_route", key_hash) for side in (df, lookup_df)
    )
    return left_df.join(right_df, ["_route", *keys], how).drop("_route")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, so nulls match as they do in `groupBy`."""
    aliases = {key: f"_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with a null-safe match on all columns of `keys_df`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, the complement of `semi_join`."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def batch_range_predicate(batch_df: DataFrame, *columns: str) -> Column:
    """Build a predicate that checks each of `columns` against its min/max range in `batch_df`.

    Unlike a join, this is pushed down to the scan, which can then skip most of a large table.
    """
    ranges = batch_df.agg(
        *(array(F.min(name), F.max(name)) for name in columns)
    ).first()
    return reduce(
        and_, (col(name).between(*bounds) for name, bounds in zip(columns, ranges))
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch_df` whose `keys` are not in `existing_df`.

    `existing_df` is first filtered to the batch's keys to avoid a full shuffle for a small batch.
    """
    matched_df = existing_df.join(batch_df.select(*keys), list(keys), "left_semi")
    return batch_df.join(matched_df.select(*keys).distinct(), list(keys), "left_anti")


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Return the values of `keys` that occur in more than `threshold` rows.

    The result is usually small, so it is materialized to allow joining back without shuffling `df`.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return materialize_as_table(
        counts_df.filter(col("_rows") > threshold).drop("_rows")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], threshold: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into groups guaranteed to have at most `threshold` rows, and all other groups.

    Only a hash of `keys` is shuffled to compute group sizes. Groups stay intact, and a hash
    collision only moves a small group to the second DataFrame, which is materialized.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*keys))
    frequent_hashes_df = find_frequent_keys(hashed_df, ["_key_hash"], threshold)
    if frequent_hashes_df.count() <= MAX_BROADCAST_HASHES:
        frequent_hashes_df = broadcast(frequent_hashes_df)
    small_groups_df, large_groups_df = (
        hashed_df.join(frequent_hashes_df, "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    return small_groups_df, materialize_as_table(large_groups_df)


def aggregate_colocated(
    df: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by `keys`, shuffling only on the subset `partition_keys`.

    Colocated rows share a shuffle block, so their repeated strings compress well. Groups too large
    for one task fall back to a regular partial aggregation and a shuffle on all keys. Separating
    the two cases reads `df` more than once.
    """
    small_groups_df, large_groups_df = split_by_group_size(
        df, partition_keys, BLOCK_ROWS
    )
    # The hash does not affect grouping. It leads as Spark sorts high-cardinality numbers fastest.
    grouped = repartition_across_tasks(small_groups_df, *partition_keys).groupBy(
        xxhash64(*keys).alias("_hash"), *keys
    )
    return (
        grouped.agg(*aggregates)
        .drop("_hash")
        .union(large_groups_df.groupBy(*keys).agg(*aggregates))
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `previous_<value_col>`, the lagged value per key, ordered by `order_col`, `value_col`.

    Rows are sorted within blocks of the integer `order_col`. Only the last row of each block goes
    through the window over the whole key. `value_col` must not contain nulls.
    """
    blocked_df = df.withColumn("_block", floor(col(order_col) / block_rows))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    boundaries_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max(struct(order_col, value_col))[value_col].alias("_last"))
        .select(*keys, "_block", lag("_last").over(key_window).alias("_handed_over"))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col, value_col)
    previous_value = coalesce(lag(value_col).over(block_window), "_handed_over")
    return blocked_df.join(boundaries_df, [*keys, "_block"]).select(
        *df.columns, previous_value.alias(f"previous_{value_col}")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    right_id: str,
    block_rows: int = BLOCK_ROWS,
    pair_filter: Column | None = None,
) -> DataFrame:
    """Inner join on `keys`, salting hot keys to distribute them across tasks.

    Both sides need `key_rows`, the approximate right-side row count, constant for each key. Right
    rows are hashed into salt buckets by `right_id`, and left rows are replicated to every bucket
    of their key. Small keys get one bucket, and the number grows with the pair count until all
    tasks are used. Both sides go through `repartition_across_tasks`, because Spark sizes tasks by
    input rather than output.

    If given, `pair_filter` filters the joined pairs and should be cheap and highly selective. A
    pair then costs far less than a replicated row, so the bucket count depends only on the row
    count and is capped at the number of tasks.
    """
    num_tasks = lit(get_shuffle_partitions(left_df))
    buckets_by_rows = ceil(col("key_rows") / block_rows)
    buckets_by_pairs = least(
        ceil(F.pow("key_rows", 2) / BLOCK_PAIRS), BLOCKS_PER_TASK * num_tasks
    )
    target_buckets = (
        greatest(buckets_by_rows, buckets_by_pairs)
        if pair_filter is None
        else least(buckets_by_rows, num_tasks)
    )
    num_buckets = greatest(target_buckets, lit(1))
    replicated_df = left_df.withColumn(
        "_salt", explode(sequence(lit(0).cast("long"), num_buckets - 1))
    )
    salted_df = right_df.withColumn("_salt", pmod(xxhash64(right_id), num_buckets))
    join_keys = [*keys, "_salt"]
    replicated_df, salted_df = (
        repartition_across_tasks(side.drop("key_rows"), *join_keys)
        for side in (replicated_df, salted_df)
    )
    pairs_df = replicated_df.join(salted_df, join_keys).drop("_salt")
    return pairs_df if pair_filter is None else pairs_df.filter(pair_filter)


def with_key_counts(
    df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join `df` to the per-key row counts of `right_df`, as `key_rows` for `salted_join`."""
    return skew_splittable_join(
        df, right_df.groupBy(*keys).agg(count("*").alias("key_rows")), keys
    )
