"""Mergeable sketches for approximate distinct counts.

A theta sketch retains the smallest hashes of its input. Unlike HyperLogLog, its estimate therefore
depends only on the set of values, not on their order, partitioning or duplicates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from quarterbook.functions import ColumnOrName

# 2 ** 14 hashes: exact up to that many values, and a standard error of 0.8% beyond.
SKETCH_BITS = 14


def distinct_sketch(value: ColumnOrName, *extra_columns: ColumnOrName) -> Column:
    """Aggregate `(value, *extra_columns)` tuples into a sketch, skipping null `value`s."""
    hashed = when(isnotnull(value), xxhash64(value, *extra_columns))
    return theta_sketch_agg(hashed, SKETCH_BITS)


def merge_sketches(sketch: ColumnOrName) -> Column:
    """Aggregate a group's sketches into their union."""
    return theta_union_agg(sketch, SKETCH_BITS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in `sketch`."""
    return theta_sketch_estimate(sketch)
