"""Window helpers for a body's quarterly history, on data with one row per body and `period`.

Each window partition has one row per calendar quarter, however many times the body was loaded.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, first, lead, when

from quarterbook.operators.vintages import BODY_KEYS


def history_window() -> WindowSpec:
    """Return a window partitioned by body and ordered by `period`."""
    return Window.partitionBy(*BODY_KEYS).orderBy("period")


def full_history_window() -> WindowSpec:
    """Return an unbounded window over a body's quarters, reusing the sort of `history_window`."""
    return history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def neighbour(column: str, offset: int) -> Column:
    """Return the body's `column` value `offset` calendar quarters later, or earlier if negative."""
    window = history_window()
    if abs(offset) > 1:
        return first(column).over(window.rangeBetween(offset, offset))
    is_adjacent = lead("period", offset).over(window) == col("period") + offset
    return when(is_adjacent, lead(column, offset).over(window))
