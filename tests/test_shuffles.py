"""The migration, reports and comparison avoid unnecessary shuffles on any input."""

import re

import pytest
from pyspark.sql.functions import count

from quarterbook.history import comparison
from quarterbook.operators import grouping
from quarterbook.reporting import queries
from tests.small_release import ledger_row
from tests.test_scaling import (
    LARGE_SCALE_CONF,
    make_skewed_df,
    largest_task_share,
    settings,
)


def history_row(quarter: str | None, **overrides) -> dict:
    """Build a synthetic history row that matches `ledger_row` for the same quarter."""
    return {
        "series_id": 1,
        "year": "2025",
        "quarter": quarter,
        "organisation": "Salt Office",
        "headcount": "50",
        "fte": "45.0",
        "original": "Original",
        "organisation_type": "Agency",
    } | overrides


@pytest.fixture
def shuffles_of(capsys):
    """Return a function listing the columns and partitioning of each shuffle in a query plan."""

    def get_shuffles(df):
        df.explain("formatted")
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        exchanges = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
        )
        return [
            (columns.split(", "), partitioning) for columns, partitioning in exchanges
        ]

    return get_shuffles


def test_aggregate_colocated_distributes_hot_key_across_tasks(spark):
    skewed_df = make_skewed_df(spark)
    partition_keys = ["organisation_name"]
    with settings(spark, LARGE_SCALE_CONF):
        counts_df = grouping.aggregate_colocated(
            skewed_df, [*partition_keys, "id"], partition_keys, count("*").alias("n")
        )
        assert largest_task_share(counts_df) < 0.1
