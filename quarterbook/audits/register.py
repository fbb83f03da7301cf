"""Audits of the register of organisations and their group spells (membership intervals)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct

from quarterbook.functions.labels import first_matching_label
from quarterbook.functions.periods import interval_bounds
from quarterbook.operators.grouping import salted_join
from quarterbook.operators.temporal import (
    merge_intervals,
    build_name_timeline,
    build_timeline,
)
from quarterbook.workspace import materialize


def name_overlaps(organisations: DataFrame) -> DataFrame:
    """Find pairs of same-name organisations in a series and the periods in which they overlap.

    An overlap begins at the later of the two start periods. Each organisation is therefore joined
    only to those with the same name at its own start, so non-overlapping pairs are never generated.
    """
    name_keys = ["series_id", "name"]
    ambiguous_names = build_name_timeline(organisations).filter("holders > 1")
    segments = ambiguous_names.selectExpr(
        "series_id",
        "organisation_name AS name",
        "start_period AS at",
        "holders AS key_rows",
    )
    candidates = materialize(
        organisations.select(*name_keys, "id", *interval_bounds())
        .join(segments, name_keys)
        .filter("at BETWEEN start_period AND end_period")
    )
    others = candidates.withColumnsRenamed(
        {"id": "other_id", "start_period": "other_start", "end_period": "other_end"}
    )
    return (
        salted_join(
            candidates.filter("start_period = at"),
            others,
            [*name_keys, "at"],
            "other_id",
        )
        .filter("other_start < start_period OR other_id < id")
        .select(
            *name_keys,
            least("id", "other_id").alias("first_id"),
            greatest("id", "other_id").alias("second_id"),
            col("start_period").alias("from_period"),
            least("end_period", "other_end").alias("to_period"),
        )
    )


def find_spell_defects(organisations: DataFrame, group_spells: DataFrame) -> DataFrame:
    """Find intervals where an active organisation has no spell ("gap") or several ("overlap").

    Report rows lose their attributes in a gap and fan out in an overlap. Organisations with no
    spells at all are intentionally ungrouped, so they are excluded.
    """
    org_keys = ["organisation_id", "series_id"]

    def build_interval(alive_count: int, spell_count: int) -> Column:
        counters = lit(alive_count).alias("alive"), lit(spell_count).alias("spells")
        return struct(*interval_bounds(), *counters)

    lifetimes = organisations.select("id", "series_id", build_interval(1, 0)).toDF(
        *org_keys, "life"
    )
    spells = group_spells.select("organisation_id", build_interval(0, 1).alias("spell"))
    intervals = lifetimes.join(spells, "organisation_id").select(
        *org_keys, inline(array("life", "spell"))
    )
    defects = (
        build_timeline(intervals, org_keys, ["alive", "spells"])
        .filter("alive > 0 AND spells != 1")
        .withColumn(
            "defect",
            first_matching_label({"gap": col("spells") == 0}, otherwise="overlap"),
        )
    )
    return merge_intervals(defects, [*org_keys, "defect"]).selectExpr(
        *org_keys, "defect", "start_period AS from_period", "end_period AS to_period"
    )


def merge_group_spells(group_spells: DataFrame) -> DataFrame:
    """Merge spells into continuous intervals per organisation and group."""
    keys = ["organisation_id", "group_id"]
    spells = group_spells.dropna(subset=keys).select(*keys, *interval_bounds())
    return merge_intervals(spells, keys)
