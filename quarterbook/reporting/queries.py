"""Reporting queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.conventions import RESTATED
from quarterbook.operators import vintages
from quarterbook.reporting import pivots
from quarterbook.sources.inputs import Inputs, query_source, read_table

QUARTER_QUERY = """
SELECT * FROM {ledger}
WHERE year = :year AND quarter = :quarter AND (:vintage IS NULL OR original = :vintage)
"""


def preferred_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger row reported for each organisation and quarter, preferring restatements."""
    preferred_rows = vintages.preferred_vintage(
        read_table(spark, data_dir, "staff_ledger")
    )
    return preferred_rows.drop("candidates")


def ledger_quarter_extract(
    spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 1
) -> DataFrame:
    """Return the ledger rows for one quarter, plus the restated rows for the previous quarter."""
    ledger = read_table(spark, data_dir, "staff_ledger")
    previous_year, previous_quarter = (
        (year, quarter - 1) if quarter > 1 else (year - 1, 4)
    )
    requests = {
        "new": {"year": year, "quarter": quarter, "vintage": None},
        "previous": {
            "year": previous_year,
            "quarter": previous_quarter,
            "vintage": RESTATED,
        },
    }
    new_rows, previous_rows = (
        query_source(spark, QUARTER_QUERY, parameters, ledger=ledger).select(
            lit(request).alias("request"), "*"
        )
        for request, parameters in requests.items()
    )
    return new_rows.unionByName(previous_rows)
