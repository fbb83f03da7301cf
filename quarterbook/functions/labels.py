"""Column expressions for report and audit labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    explode,
    get,
    lit,
    when,
)

from quarterbook.conventions import INDETERMINATE
from quarterbook.functions import ColumnOrName, as_column


def override_label(lookup_label: ColumnOrName, rule_label: ColumnOrName) -> Column:
    """Return the group or type set by a label rule, falling back to the lookup value."""
    return coalesce(rule_label, lookup_label)


def flag_yes_no(flag: ColumnOrName) -> Column:
    """Map 1 to "Y" and anything else, including null, to "N"."""
    return when(as_column(flag) == 1, "Y").otherwise("N")


def determinate_fallback(
    latest_name: ColumnOrName, value: ColumnOrName, fallback: ColumnOrName
) -> Column:
    """Return `fallback` where `latest_name` is exactly `INDETERMINATE`, otherwise `value`."""
    is_indeterminate = as_column(latest_name) == INDETERMINATE
    return when(is_indeterminate, as_column(fallback)).otherwise(as_column(value))


def sentinel_fallback(value: Column, sentinel: str, fallback: Column) -> Column:
    """Return `fallback` where `value` equals `sentinel`, otherwise `value`."""
    return when(value == sentinel, fallback).otherwise(value)


def add_suffix(name: ColumnOrName, suffix: ColumnOrName) -> Column:
    """Append `suffix` to `name`, treating a null suffix as empty."""
    return concat(name, coalesce(suffix, lit("")))


def add_iteration_suffix(
    name: ColumnOrName, year: ColumnOrName, iterations: ColumnOrName
) -> Column:
    """Append the suffix of the first `(from_year, to_year, suffix)` covering `year` to `name`."""
    year = as_column(year)
    matching_iterations = F.filter(
        iterations,
        lambda x: x.isNotNull()
        & year.between(coalesce(x["from_year"], year), coalesce(x["to_year"], year)),
    )
    return add_suffix(name, get(matching_iterations, 0)["suffix"])


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or `otherwise` if none matches."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per label whose condition is true."""
    labels = (
        when(condition, label).otherwise("") for label, condition in conditions.items()
    )
    return explode(array_remove(array(*labels), ""))
