"""Operators on period intervals with inclusive `start_period` and `end_period` bounds.

Intervals with equal bounds are pre-aggregated before any window or `collect_list`. A task's state
per key is therefore bounded by the calendar range, however many intervals share that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from quarterbook.functions.periods import (
    interval_bounds,
    is_within_interval,
    period_ordinal,
)


def _filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    return intervals.filter("start_period <= end_period")


def _exclusive_end() -> Column:
    return col("end_period").cast("long") + 1


def build_timeline(
    intervals: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Split each key's intervals into disjoint segments at every interval boundary.

    Each of `counters` is summed over the intervals that cover the segment. `label` comes from the
    covering interval that ends last. Intervals that start after their end are ignored.
    """
    boundary_events = array(
        struct(col("start_period").cast("long").alias("_at"), lit(1).alias("_sign")),
        struct(_exclusive_end().alias("_at"), lit(-1).alias("_sign")),
    )
    running_window = Window.partitionBy(*keys).orderBy("_at")
    boundary_aggs = [F.sum(col(name) * col("_sign")).alias(name) for name in counters]
    running_aggs = [F.sum(name).over(running_window).alias(name) for name in counters]
    if label:
        boundary_aggs.append(F.max(struct("end_period", label)).alias("_longest"))
        latest_ending = F.max("_longest").over(running_window)
        running_aggs.append(
            when(latest_ending["end_period"] >= col("_at"), latest_ending[label]).alias(
                label
            )
        )
    segments = (
        _filter_valid_intervals(intervals)
        .select("*", inline(boundary_events))
        .groupBy(*keys, "_at")
        .agg(*boundary_aggs)
        .select(
            *keys, "_at", lead("_at").over(running_window).alias("_next"), *running_aggs
        )
        .filter(isnotnull("_next"))
    )
    return segments.withColumns(
        {
            "start_period": col("_at").try_cast("int"),
            "end_period": (col("_next") - 1).cast("int"),
        }
    ).drop("_at", "_next")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals; `merged_rows` counts those merged."""
    start_window = Window.partitionBy(*keys).orderBy("start_period")
    previous_max_end = F.max(_exclusive_end()).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start_period") > previous_max_end, lit(True))
    return (
        _filter_valid_intervals(intervals)
        .groupBy(*keys, "start_period")
        .agg(F.max("end_period").alias("end_period"), count("*").alias("merged_rows"))
        .withColumn("_opens_run", is_run_start)
        .withColumn("_run", count_if("_opens_run").over(start_window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("start_period").alias("start_period"),
            F.max("end_period").alias("end_period"),
            F.sum("merged_rows").alias("merged_rows"),
        )
        .drop("_run")
    )


def resolve_overlaps_by_latest_start(
    intervals: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Return disjoint segments per key, with the `label` of the latest-starting covering interval.

    Ties are broken by the lowest label.
    """
    start = col("start_period")
    end = col("end_period")
    ranked = (
        _filter_valid_intervals(intervals)
        .groupBy(*keys, start, end)
        .agg(F.min(label).alias(label))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct(-start, label, start, end))).alias(
                "_ranked"
            ),
            sort_array(
                array_union(
                    collect_set(start.cast("long")), collect_set(_exclusive_end())
                )
            ).alias("_bounds"),
        )
    )
    segments = ranked.select("*", posexplode("_bounds").alias("_position", "_at"))
    segment_start = col("_at")
    covering = F.filter(
        "_ranked", lambda x: segment_start.between(x["start_period"], x["end_period"])
    )
    return segments.select(
        *keys,
        segment_start.try_cast("int").alias("start_period"),
        (get("_bounds", col("_position") + 1) - 1).cast("int").alias("end_period"),
        explode(F.slice(covering[label], 1, 1)).alias(label),
    )


def interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    period: Column,
    null_salt_column: str | None = None,
) -> DataFrame:
    """Left join `facts` to every interval with the same `keys` that covers `period`.

    Facts with a null key never match, but a shuffle would send them all to one partition. Set
    `null_salt_column` to a high-cardinality string column to partition them by that instead. The
    hash in the join keys lets Spark split any other hot key, as in `skew_splittable_join`.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    key_exprs = [
        f"coalesce({key}, {null_salt_column})" if null_salt_column else key
        for key in keys
    ]
    conditions = [
        f"xxhash64({', '.join(key_exprs)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    conditions += [
        f"{expr} = _{key} AND {key} IS NOT NULL" for expr, key in zip(key_exprs, keys)
    ]
    typed_intervals = intervals.withColumns(
        {key: col(key).cast(facts.schema[key].dataType) for key in keys}
    )
    join_condition = F.expr(" AND ".join(conditions)) & is_within_interval(period)
    return facts.join(
        typed_intervals.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def build_name_timeline(organisations: DataFrame) -> DataFrame:
    """Build a timeline per series and name; `holders` counts the organisations in each segment.

    `organisation_id` is set only where exactly one organisation has the name.
    """
    names = organisations.filter(isnotnull("name")).select(
        "series_id",
        col("name").alias("organisation_name"),
        col("id").alias("organisation_id"),
        lit(1).alias("holders"),
        *interval_bounds(),
    )
    segments = build_timeline(
        names, ["series_id", "organisation_name"], ["holders"], "organisation_id"
    )
    unambiguous_id = when(col("holders") == 1, col("organisation_id"))
    return segments.withColumn("organisation_id", unambiguous_id)


def resolve_entity_id(df: DataFrame, organisations: DataFrame) -> DataFrame:
    """Look up `organisation_id` by series and organisation name, as of each row's quarter.

    It is null if the name is unmatched or ambiguous; `holders` distinguishes the two. The register
    is first split into disjoint segments, so the join preserves the row count and needs no
    deduplication afterwards.
    """
    return interval_join(
        df.drop("organisation_id"),
        build_name_timeline(organisations),
        ["series_id", "organisation_name"],
        period_ordinal(),
    ).drop("start_period", "end_period")
