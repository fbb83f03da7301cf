"""Operators to filter, count and deduplicate the ledger's vintages for a quarter."""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from quarterbook.conventions import ORIGINAL, RESTATED, TOTAL_ROW
from quarterbook.functions.periods import is_calendar_quarter, period_ordinal
from quarterbook.operators.grouping import first_per_group

# The id comes first because Spark sorts fastest on a high-cardinality leading column.
BODY_KEYS = ("organisation_id", "series_id")
BODY_QUARTER_KEYS = (*BODY_KEYS, "year", "quarter")

BODY_COLUMNS = ("series_id", "organisation_id")
SERIES_QUARTER_KEYS = ("series_id", "year", "quarter")

# Restatements take precedence; name and id are only deterministic tie-breakers.
PREFERENCE_ORDER = ("unrestated", "organisation_name", "id")
# If ids may change when the ledger is rebuilt, break ties on the figures before the id.
PREFERENCE_ORDER_BY_FIGURES = ("unrestated", "organisation_name", "figure_order", "id")

TieBreaker = Literal["by_id", "by_figures"]
Quarter = tuple[int | None, int | None]


def is_restated() -> Column:
    """Return whether a row's vintage is exactly "Restated"; never null."""
    return col("original").eqNullSafe(RESTATED)


def choose_vintage(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, ties: TieBreaker = "by_id"
) -> DataFrame:
    """Return the preferred row of each group. Figures from different rows are never mixed."""
    ranked = df.withColumn("unrestated", ~is_restated())
    if ties == "by_id":
        return first_per_group(ranked, keys, PREFERENCE_ORDER, *aggregates).drop(
            "unrestated"
        )
    nulls_last = (
        struct(isnull(name), name) for name in ("headcount", "fte", "original")
    )
    ranked = ranked.withColumn("figure_order", struct(*nulls_last))
    preferred = first_per_group(ranked, keys, PREFERENCE_ORDER_BY_FIGURES, *aggregates)
    return preferred.drop("unrestated", "figure_order")


def preferred_vintage(
    ledger: DataFrame,
    null_keys: Literal["collapse", "by_name"] = "collapse",
    ties: TieBreaker = "by_id",
) -> DataFrame:
    """Return the preferred row per organisation and quarter, with the number of `candidates`.

    Rows with a null organisation id collapse to one row per series and quarter, as in the published
    report. If `null_keys` is "by_name", each unmatched name is deduplicated separately.
    """
    if null_keys not in ("collapse", "by_name"):
        raise ValueError(
            f"null_keys must be 'collapse' or 'by_name', not {null_keys!r}"
        )
    df, keys = ledger, list(BODY_QUARTER_KEYS)
    if null_keys == "by_name":
        unmatched_name = when(isnull("organisation_id"), col("organisation_name"))
        df = ledger.withColumn("unmatched_name", unmatched_name)
        keys = [*keys, "unmatched_name"]
    preferred = choose_vintage(df, keys, count("*").alias("candidates"), ties=ties)
    return preferred.select(*ledger.columns, "candidates")


def filter_resolved_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with an organisation id and a valid calendar quarter, adding `period`."""
    resolved = ledger.filter(isnotnull("organisation_id") & is_calendar_quarter())
    return resolved.withColumn("period", period_ordinal())


def filter_body_rows(ledger: DataFrame) -> DataFrame:
    """Return resolved rows, excluding the published totals to avoid double-counting staff."""
    return filter_resolved_rows(ledger).filter(col("organisation_name") != TOTAL_ROW)


def select_preferred_figures(ledger: DataFrame, *figures: str) -> DataFrame:
    """Return the id, name and `figures` of the preferred vintage per organisation and `period`."""
    df = filter_body_rows(ledger).withColumn("unrestated", ~is_restated())
    projected = df.select(*BODY_KEYS, "period", *PREFERENCE_ORDER, *figures)
    return first_per_group(projected, [*BODY_KEYS, "period"], PREFERENCE_ORDER).drop(
        "unrestated"
    )


def filter_positive_fte(ledger: DataFrame) -> DataFrame:
    """Return the preferred figures with positive FTE, so that ratios and logarithms are defined."""
    return select_preferred_figures(ledger, "fte").filter("fte > 0")


def headcount_pairs(ledger: DataFrame) -> DataFrame:
    """Return `original_headcount` and `restated_headcount` per organisation and period with both.

    If a vintage was loaded more than once, the row with the lowest id is used.
    """

    def get_headcount(vintage: str) -> Column:
        return min_by("headcount", when(col("original") == vintage, col("id")))

    return (
        filter_body_rows(ledger)
        .filter(isnotnull("headcount") & col("original").isin(ORIGINAL, RESTATED))
        .groupBy(*BODY_KEYS, "period")
        .agg(
            get_headcount(ORIGINAL).alias("original_headcount"),
            get_headcount(RESTATED).alias("restated_headcount"),
        )
        .dropna(subset=["original_headcount", "restated_headcount"])
    )


def filter_periods(
    ledger: DataFrame, quarters: Iterable[Quarter], vintage: str | None = None
) -> DataFrame:
    """Filter to the given `(year, quarter)` pairs and optional `vintage`. Prunes partitions."""

    def null_safe_equals(column: str, value: int | None) -> str:
        return f"{column} IS NULL" if value is None else f"{column} = {int(value)}"

    predicates_by_year: dict[int | None, list[str]] = {}
    for year, quarter in quarters:
        predicates_by_year.setdefault(year, []).append(
            null_safe_equals("quarter", quarter)
        )
    year_clauses = [
        f"{null_safe_equals('year', y)} AND ({' OR '.join(predicates)})"
        for y, predicates in predicates_by_year.items()
    ]
    df = ledger.filter(" OR ".join(year_clauses) or "false")
    return df if vintage is None else df.filter(col("original") == vintage)


def count_period_rows(ledger: DataFrame) -> DataFrame:
    """Count total, restated and unresolved (null organisation id) rows per series and quarter."""
    return ledger.groupBy(
        "series_id",
        col("year").cast("int").alias("year"),
        col("quarter").cast("int").alias("quarter"),
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_restated()).alias("restated_rows"),
        count_if(isnull("organisation_id")).alias("unresolved_rows"),
    )
