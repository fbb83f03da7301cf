"""Column expressions for parsing staff figures from cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, regexp_extract

from quarterbook.functions import ColumnOrName
from quarterbook.functions.text import blank_to_null

# Matches a figure that fits the ledger: up to nine integer digits, optional fraction and padding.
FIGURE_PATTERN = r"(?U)\A\s*(-?[0-9]{1,9})(?:\.[0-9]+)?\s*\z"


def parse_figure(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse `text` as `data_type`, truncating toward zero; null if invalid or out of range."""
    # A failed cast throws a costly exception inside Spark, so null out non-numeric text first.
    return blank_to_null(regexp_extract(text, FIGURE_PATTERN, 1)).try_cast(data_type)


def is_storable_figure(text: ColumnOrName, data_type: str = "int") -> Column:
    """Check whether `text` is null or parses as `data_type`; never returns null."""
    return isnull(text) | parse_figure(text, data_type).isNotNull()


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum `column` over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
