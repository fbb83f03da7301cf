"""Queries on the manually maintained history in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from quarterbook.history.profile import profile_history
from quarterbook.sources.inputs import read_table


def approx_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history column's blanks, NA tokens, numbers, lengths and distinct values."""
    return profile_history(read_table(spark, data_dir, "collated_history"))
