"""Staffing by departmental group.

Unlike the published report, these assign each organisation exactly one group per quarter, so
overlapping spells cannot double-count its staff. Unassigned organisations form the null group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from quarterbook.functions.figures import sum_or_zero
from quarterbook.functions.periods import (
    interval_bounds,
    is_within_interval,
    year_and_quarter,
)
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.histories import neighbour
from quarterbook.operators.temporal import resolve_overlaps_by_latest_start
from quarterbook.operators.vintages import (
    SERIES_QUARTER_KEYS,
    select_preferred_figures,
    filter_body_rows,
)
from quarterbook.workspace import materialize

FLOW_TYPES = (
    "opening",
    "organic",
    "moved_in",
    "entered",
    "moved_out",
    "exited",
    "closing",
)


def assign_groups(figures: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Add `group_id` from the latest-starting spell that covers each row's `period`.

    `figures` has one row per organisation and period, so there are no hot keys. A plain join on
    organisation is sufficient, and a later window by organisation can reuse its partitioning.
    """
    spells = group_spells.select(
        "organisation_id", "group_id", *interval_bounds()
    ).dropna()
    memberships = resolve_overlaps_by_latest_start(
        spells, ["organisation_id"], "group_id"
    ).withColumnRenamed("organisation_id", "member_id")
    is_member = (col("organisation_id") == col("member_id")) & is_within_interval(
        "period"
    )
    return figures.join(memberships, is_member, "left").select(
        *figures.columns, "group_id"
    )


def staff_total_aggregates() -> list[Column]:
    """Return aggregate expressions for the `members` count and total `headcount` and `fte`."""
    sums = (sum_or_zero(metric).alias(metric) for metric in ("headcount", "fte"))
    return [count("*").alias("members"), *sums]


def aggregate_by_group(figures: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Sum preferred-vintage `figures` by series, group and quarter."""
    members = assign_groups(figures, group_spells)
    return members.groupBy("series_id", "group_id", *year_and_quarter()).agg(
        *staff_total_aggregates()
    )


def group_quarter_totals(ledger: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Return each group's quarterly staff totals and its share of the series FTE."""
    figures = select_preferred_figures(ledger, "headcount", "fte")
    group_totals = materialize(aggregate_by_group(figures, group_spells))
    series_totals = group_totals.groupBy(*SERIES_QUARTER_KEYS).agg(
        F.sum("fte").alias("series_fte")
    )
    return skew_splittable_join(
        group_totals, series_totals, SERIES_QUARTER_KEYS
    ).select(*group_totals.columns, try_divide("fte", "series_fte").alias("fte_share"))


def _consecutive_periods(ledger: DataFrame) -> DataFrame:
    """Return the periods of each series whose preceding period is also present."""
    calendars = (
        filter_body_rows(ledger)
        .groupBy("series_id")
        .agg(collect_set("period").alias("periods"))
    )
    consecutive = array_intersect(
        "periods", transform("periods", lambda period: period + 1)
    )
    return calendars.select("series_id", explode(consecutive).alias("period"))


def group_change_breakdown(ledger: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Break down each group's FTE change between consecutive quarters of its series by cause.

    opening + organic + moved_in + entered - moved_out - exited = closing. Each row emits a closing
    entry for its own quarter and an opening entry for the next, which avoids a self-join.
    """
    figures = select_preferred_figures(ledger, "fte").fillna(0, ["fte"])
    group_id = col("group_id")
    fte = col("fte").cast("long")
    with_neighbours = assign_groups(figures, group_spells).withColumns(
        {
            "fte_before": neighbour("fte", -1),
            "group_before": neighbour("group_id", -1),
            "fte_after": neighbour("fte", 1),
            "group_after": neighbour("group_id", 1),
        }
    )

    def build_entry(period: Column, **flows: Column) -> Column:
        amounts = (
            flows.get(flow, lit(None)).cast("long").alias(flow) for flow in FLOW_TYPES
        )
        return struct(period.alias("period"), *amounts)

    has_previous = isnotnull("fte_before")
    has_next = isnotnull("fte_after")
    group_unchanged = group_id.eqNullSafe(col("group_before"))
    closing = build_entry(
        col("period"),
        closing=fte,
        organic=when(group_unchanged, fte - col("fte_before")),
        moved_in=when(has_previous & ~group_unchanged, fte),
        entered=when(~has_previous, fte),
    )
    opening = build_entry(
        col("period") + 1,
        opening=fte,
        moved_out=when(has_next & ~group_id.eqNullSafe(col("group_after")), fte),
        exited=when(~has_next, fte),
    )
    return (
        with_neighbours.select("series_id", "group_id", inline(array(closing, opening)))
        .groupBy("series_id", "group_id", "period")
        .agg(*(sum_or_zero(flow).alias(flow) for flow in FLOW_TYPES))
        .join(_consecutive_periods(ledger), ["series_id", "period"])
        .select("series_id", "group_id", *year_and_quarter(), *FLOW_TYPES)
    )


def group_transfer_flows(ledger: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Count the organisations and staff transferred between groups in each quarter."""
    transfer_keys = ["from_group_id", "to_group_id"]
    return (
        assign_groups(
            select_preferred_figures(ledger, "headcount", "fte"), group_spells
        )
        .withColumns(
            {"from_group_id": neighbour("group_id", -1), "to_group_id": col("group_id")}
        )
        .filter("from_group_id != to_group_id")
        .groupBy("series_id", *year_and_quarter(), *transfer_keys)
        .agg(*staff_total_aggregates())
        .withColumnRenamed("members", "moved")
    )
