"""Approximate statistics across all series, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, percentile_approx

from quarterbook.functions.figures import sum_or_zero
from quarterbook.functions.periods import is_calendar_quarter, year_and_quarter
from quarterbook.functions.sketches import (
    distinct_sketch,
    estimate_distinct_count,
    merge_sketches,
)
from quarterbook.operators.vintages import select_preferred_figures

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_quarterly_sketches(ledger: DataFrame) -> DataFrame:
    """Return each quarter's row count and distinct-count sketches of organisations and names."""
    period_cols = [col(name).cast("int").alias(name) for name in ("year", "quarter")]
    return (
        ledger.filter(is_calendar_quarter())
        .groupBy(*period_cols)
        .agg(
            count("*").alias("n_rows"),
            distinct_sketch("organisation_id").alias("organisations"),
            distinct_sketch("organisation_name", "series_id").alias("names"),
        )
    )


def _merged_sketch_aggregates() -> list[Column]:
    sketches = (merge_sketches(name).alias(name) for name in ("organisations", "names"))
    return [sum_or_zero("n_rows").alias("n_rows"), *sketches]


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct organisations and names per quarter, per year (null quarter) and overall.

    `sketches` may contain several rows per quarter, so incremental loads only need to append.
    """
    by_period = sketches.groupingSets(
        [["year", "quarter"], ["year"]], "year", "quarter"
    )
    rollup = by_period.agg(*_merged_sketch_aggregates()).unionByName(
        sketches.agg(*_merged_sketch_aggregates()), True
    )
    return rollup.select(
        "year",
        "quarter",
        "n_rows",
        estimate_distinct_count("organisations").alias("distinct_organisations"),
        estimate_distinct_count("names").alias("distinct_names"),
    )


def size_quantiles(ledger: DataFrame, organisations: DataFrame) -> DataFrame:
    """Estimate FTE quantiles per organisation type and quarter, without interpolation."""
    org_types = organisations.selectExpr(
        "id AS organisation_id", "type AS organisation_type"
    )
    quantiles = percentile_approx("fte", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        select_preferred_figures(ledger, "fte")
        .filter(isnotnull("fte"))
        .join(org_types, "organisation_id", "left")
        .groupBy("organisation_type", *year_and_quarter())
        .agg(
            count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
