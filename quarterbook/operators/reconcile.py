"""Table comparison, either by key or as multisets of rows.

Both approaches union the two sides and aggregate once. Unlike a full outer join, this avoids
fan-out on duplicate keys and partially aggregates hot keys before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline_outer,
    isnull,
    lit,
    when,
)

from quarterbook.functions.labels import first_matching_label
from quarterbook.operators.grouping import aggregate_colocated
from quarterbook.workspace import materialize_as_table


@dataclass(frozen=True)
class Reconciliation:
    """The result of `reconcile`.

    `outcomes` has one row per key, with its `status` and, if that is "different", its `mismatches`.
    """

    keys: tuple[str, ...]
    outcomes: DataFrame
    left_only_columns: tuple[str, ...]
    right_only_columns: tuple[str, ...]

    def differences(self) -> DataFrame:
        """Return a row per unmatched or duplicate key, and a "mismatch" row per differing value."""
        status = when(col("status") == "different", "mismatch").otherwise(col("status"))
        return self.outcomes.filter(col("status") != "equal").select(
            *self.keys, status.alias("status"), inline_outer("mismatches")
        )

    def summary(self, *group_by: str) -> DataFrame:
        """Count keys per status and mismatches per column, as `n`."""
        null_column_name = array(lit(None).cast("string"))
        column_name = explode(concat(null_column_name, col("mismatches.column_name")))
        status = when(isnull("column_name"), col("status")).otherwise("mismatch")
        return (
            self.outcomes.select(*group_by, "status", column_name.alias("column_name"))
            .groupBy(*group_by, status.alias("status"), "column_name")
            .agg(count("*").alias("n"))
        )


def _mismatches(columns: Sequence[str]) -> Column:
    """Return `(column_name, left_value, right_value)` where arrays `_left` and `_right` differ."""
    cells = arrays_zip(
        lit(list(columns)).alias("column_name"),
        col("_left").alias("left_value"),
        col("_right").alias("right_value"),
    )
    return F.filter(
        cells, lambda cell: ~cell["left_value"].eqNullSafe(cell["right_value"])
    )


def reconcile(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    together: Sequence[str] = (),
) -> Reconciliation:
    """Match rows on `keys` and compare the shared columns as strings, using null-safe equality.

    A key duplicated on either side cannot be matched and is reported as "duplicate_key".

    If rows sharing a subset of the keys have repeated strings, pass that subset as `together` to
    colocate them (see `aggregate_colocated`). `left_df` is then read more than once, while
    `right_df` is materialized once, so pass the more expensive input as `right_df`.
    """
    value_columns = [
        name
        for name in left_df.columns
        if name in right_df.columns and name not in keys
    ]
    string_columns = [col(name).cast("string") for name in value_columns]

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*keys, lit(is_left).alias("_is_left"), *string_columns)

    is_left_row = col("_is_left")
    values = array(*value_columns)
    aggregates = (
        count_if(is_left_row).alias("_left_rows"),
        count_if(~is_left_row).alias("_right_rows"),
        any_value(when(is_left_row, values), True).alias("_left"),
        any_value(when(~is_left_row, values), True).alias("_right"),
    )
    if together:
        materialized_df = materialize_as_table(right_df.select(*keys, *value_columns))
        combined_df = tag_side(left_df, True).unionByName(
            tag_side(materialized_df, False)
        )
        paired_df = aggregate_colocated(combined_df, keys, together, *aggregates)
    else:
        paired_df = (
            tag_side(left_df, True)
            .unionByName(tag_side(right_df, False))
            .groupBy(*keys)
            .agg(*aggregates)
        )
    left_count = col("_left_rows")
    right_count = col("_right_rows")
    status = first_matching_label(
        {
            "duplicate_key": greatest(left_count, right_count) > 1,
            "left_only": right_count == 0,
            "right_only": left_count == 0,
            "equal": col("_left").eqNullSafe(col("_right")),
        },
        otherwise="different",
    )
    mismatches = when(status == "different", _mismatches(value_columns)).otherwise(
        array()
    )
    return Reconciliation(
        keys=tuple(keys),
        outcomes=paired_df.select(
            *keys, status.alias("status"), mismatches.alias("mismatches")
        ),
        left_only_columns=tuple(
            name for name in left_df.columns if name not in right_df.columns
        ),
        right_only_columns=tuple(
            name for name in right_df.columns if name not in left_df.columns
        ),
    )


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return distinct rows whose count differs, with `change` ("added"/"removed") and `copies`."""
    count_delta = col("_balance")
    return (
        before_df.withColumn("_weight", lit(-1))
        .unionByName(after_df.withColumn("_weight", lit(1)))
        .groupBy(*before_df.columns)
        .agg(F.sum("_weight").alias("_balance"))
        .filter(count_delta != 0)
        .select(
            *before_df.columns,
            when(count_delta > 0, "added").otherwise("removed").alias("change"),
            F.abs(count_delta).alias("copies"),
        )
    )
