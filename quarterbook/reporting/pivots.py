"""Precomputed pivot tables over the published report."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, grouping_id, lit, when

from quarterbook.conventions import TOTAL_ROW
from quarterbook.functions.periods import is_calendar_quarter

CUBE_DIMENSIONS = ("departmental_group", "organisation_type", "core_department")


def _exclude_totals(report: DataFrame) -> DataFrame:
    int_columns = {name: col(name).cast("int") for name in ("year", "quarter")}
    return report.filter(col("organisation") != TOTAL_ROW).withColumns(int_columns)


def report_cube(report: DataFrame) -> DataFrame:
    """Aggregate staff per series and quarter over every subset of group, type and core flag.

    The `rolled_up` bitmask distinguishes subtotals from real nulls: 4 = group, 2 = type, 1 = flag.
    Rows are pre-aggregated at the finest grain, so only those totals expand into 8 grouping sets.
    """
    keys = ["series_id", "year", "quarter"]
    sums = [F.sum(name).alias(name) for name in ("n_rows", "headcount", "fte")]
    grouped = (
        _exclude_totals(report)
        .withColumn("n_rows", lit(1))
        .groupBy(*keys, *CUBE_DIMENSIONS)
    )
    grouping_sets = [
        [*keys, *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        grouped.agg(*sums)
        .groupingSets(grouping_sets, *keys, *CUBE_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums)
        .select(*keys, "rolled_up", *CUBE_DIMENSIONS, "n_rows", "headcount", "fte")
    )


def latest_group_pivot(report: DataFrame) -> DataFrame:
    """Pivot each year's FTE into quarter columns, by latest group and organisation."""
    keys = ["series_id", "latest_departmental_group", "latest_organisation", "year"]
    columns = {f"fte_q{q}": when(col("quarter") == q, col("fte")) for q in range(1, 5)}
    return (
        _exclude_totals(report)
        .filter(is_calendar_quarter())
        .groupBy(*keys)
        .agg(
            *(F.sum(fte).alias(name) for name, fte in columns.items()),
            count_distinct("organisation").alias("reported_names"),
        )
    )
