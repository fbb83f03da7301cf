"""Select the releases eligible to load, so that no quarter is duplicated in the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    exists,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from quarterbook.functions.periods import is_calendar_quarter, period_ordinal
from quarterbook.operators.grouping import first_per_group, skew_splittable_join
from quarterbook.operators.vintages import count_period_rows
from quarterbook.releases.sheets import PERIOD_COLUMNS

MANIFEST_ORDER = ("entry_idx", "release_id")


def select_latest_releases(
    manifest: DataFrame, per: Sequence[str] = ("series_id",)
) -> DataFrame:
    """Return the last manifest entry for each `per` key (series by default), regardless of date."""
    last_entry = max_by(struct(*manifest.columns), struct(*MANIFEST_ORDER))
    return manifest.groupBy(*per).agg(last_entry.alias("entry")).select("entry.*")


def check_release_conflicts(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check each dated entry independently for conflicts with its series' existing ledger rows.

    `may_load` is true if both periods were parsed, there are no `new_quarter_rows` of any vintage,
    and there are no `restated_rows` for the previous quarter.
    """
    count_entry = struct(period_ordinal(), struct("n_rows", "restated_rows"))
    # One map entry per calendar quarter, so that both lookups share one scan of the ledger.
    counts_by_series = (
        count_period_rows(ledger.filter(is_calendar_quarter()))
        .groupBy("series_id")
        .agg(map_from_entries(collect_list(count_entry)).alias("held"))
    )

    def get_row_count(period_column: str, count_field: str) -> Column:
        return coalesce(try_element_at("held", period_column)[count_field], lit(0))

    new_quarter_rows = get_row_count("new_period", "n_rows")
    restated_rows = get_row_count("previous_period", "restated_rows")
    has_periods = isnotnull("new_period") & isnotnull("previous_period")
    return skew_splittable_join(
        entries, counts_by_series, ["series_id"], "left"
    ).select(
        *entries.columns,
        new_quarter_rows.alias("new_quarter_rows"),
        restated_rows.alias("restated_rows"),
        (has_periods & (new_quarter_rows + restated_rows == 0)).alias("may_load"),
    )


def _admit_next(loaded: Column, entry: Column) -> Column:
    """Append `entry` to `loaded` unless its quarters conflict with an entry already loaded."""
    new_period = entry["new_period"]
    previous_period = entry["previous_period"]
    has_conflict = exists(
        loaded,
        lambda existing: (existing["new_period"] == new_period)
        | (existing["previous_period"] == new_period)
        | (existing["previous_period"] == previous_period),
    )
    return when(has_conflict, loaded).otherwise(concat(loaded, array(entry)))


def admit_releases(
    entries: DataFrame, ledger: DataFrame, order_by: Sequence[str] = MANIFEST_ORDER
) -> DataFrame:
    """Return the valid, dated `entries` that would load if processed sequentially by `order_by`.

    Eligibility depends on which earlier entries loaded, so this is a fold over each series. An
    entry with the same two periods as an earlier one can never load. Deduplicating those first
    bounds the array size by the calendar range, regardless of manifest size.
    """
    candidates = check_release_conflicts(entries, ledger).filter("may_load")
    entry_columns = list(dict.fromkeys([*order_by, "release_id", *PERIOD_COLUMNS]))
    deduplicated = first_per_group(
        candidates.select("series_id", *entry_columns),
        ["series_id", *PERIOD_COLUMNS],
        order_by,
    )
    queues = deduplicated.groupBy("series_id").agg(
        sort_array(collect_list(struct(*entry_columns))).alias("queue")
    )
    loaded = aggregate("queue", F.slice("queue", 1, 0), _admit_next)
    admitted_ids = queues.select(explode(loaded["release_id"]).alias("release_id"))
    return entries.join(admitted_ids, "release_id", "left_semi")
