"""Column selection, validation and schema enforcement for table reads and writes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, raise_error, when
from pyspark.sql.types import StructType

from quarterbook.errors import MissingColumnsError
from quarterbook.functions.ids import keyed_uuid


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` if any of `columns` is missing."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")
    return df


def drop_derived_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop `columns`, raising if any is missing, since that indicates the wrong input table."""
    return require_columns(df, columns).drop(*columns)


def select_display_columns(
    df: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Select and rename the columns in `display_names`, in mapping order."""
    return df.select(*display_names).toDF(*display_names.values())


def add_row_id(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Prepend `id`, a deterministic UUID derived from `key_columns`, which must form a unique key.

    A random UUID would change on task retry, which could produce duplicate ids.
    """
    return df.select(keyed_uuid(*key_columns).alias("id"), "*")


def enforce_schema(
    df: DataFrame, schema: StructType, max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Select and cast the columns of `schema`. Fail on overlong strings instead of truncating."""
    typed_df = require_columns(df, schema.names).selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )
    for name, limit in (max_lengths or {}).items():
        length_error = raise_error(lit(f"{name} is longer than {limit} characters"))
        validated = when(length(name) > limit, length_error).otherwise(col(name))
        typed_df = typed_df.withColumn(name, validated)
    return typed_df
