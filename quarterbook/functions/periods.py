"""Quarters as consecutive integers: a period is `year * 4 + quarter`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    lit,
    pmod,
    regexp_substr,
    when,
)

from quarterbook.functions import ColumnOrName, as_column

# Sentinel periods for intervals with an unbounded start or end.
OPEN_START = 0
OPEN_END = 2147483647

MONTHS_BY_QUARTER = {
    1: ("January", "February", "March"),
    2: ("April", "May", "June"),
    3: ("July", "August", "September"),
    4: ("October", "November", "December"),
}


def period_ordinal(
    year: ColumnOrName = "year", quarter: ColumnOrName = "quarter"
) -> Column:
    """Convert a year and quarter to a period; null if either is null."""
    return as_column(year).cast("int") * 4 + as_column(quarter)


def year_of(period: ColumnOrName) -> Column:
    """Extract the year from `period`."""
    return floor((as_column(period) - 1) / 4).cast("int")


def quarter_of(period: ColumnOrName) -> Column:
    """Extract the quarter (1 to 4) from `period`."""
    return (pmod(as_column(period) - 1, lit(4)) + 1).cast("int")


def year_and_quarter(period: ColumnOrName = "period") -> list[Column]:
    """Split `period` into `year` and `quarter` columns."""
    return [year_of(period).alias("year"), quarter_of(period).alias("quarter")]


def period_label(period: ColumnOrName) -> Column:
    """Format `period` as a label such as "2026 Q1"."""
    return concat(
        year_of(period).cast("string"), lit(" Q"), quarter_of(period).cast("string")
    )


def is_calendar_quarter() -> Column:
    """Check whether a row has a `year` and a `quarter` from 1 to 4; never returns null."""
    quarter = col("quarter")
    return isnotnull("year") & quarter.isNotNull() & quarter.between(1, 4)


def interval_bounds() -> list[Column]:
    """Return inclusive `start_period` and `end_period`; a null year or quarter means unbounded."""
    start = period_ordinal("start_year", "start_quarter")
    end = period_ordinal("end_year", "end_quarter")
    return [
        coalesce(start, lit(OPEN_START)).alias("start_period"),
        coalesce(end, lit(OPEN_END)).alias("end_period"),
    ]


def is_within_interval(period: ColumnOrName) -> Column:
    """Check whether `period` is between a row's `start_period` and `end_period`, inclusive."""
    return as_column(period).between(col("start_period"), col("end_period"))


def _label_pattern(quarter: int) -> str:
    months = "|".join(f"{month}|{month[:3]}" for month in MONTHS_BY_QUARTER[quarter])
    return rf"(?i)\A(?:(?:{months}|Q{quarter}) [0-9]{{4}}|[0-9]{{4}} Q{quarter})\z"


def parse_period(label: ColumnOrName) -> Column:
    """Parse "March 2026", "Mar 2026", "2026 Q1" or "Q1 2026", ignoring case; null otherwise."""
    label = as_column(label)
    quarter = coalesce(
        *(when(label.rlike(_label_pattern(q)), q) for q in MONTHS_BY_QUARTER)
    )
    return period_ordinal(regexp_substr(label, lit("[0-9]{4}")), quarter)
