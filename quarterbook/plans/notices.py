"""Quarantine and logging for rows that need manual review."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from quarterbook.sources.store import Table, Transaction

logger = logging.getLogger(__name__)


def quarantine_rows(
    transaction: Transaction,
    table: Table,
    df: DataFrame,
    description: str,
    level: int = logging.WARNING,
) -> DataFrame:
    """Append `df` to `table`. Log only the row count and location, since `df` may be very large."""
    observation = Observation()
    appended = transaction.append(
        table, df.observe(observation, count("*").alias("rows"))
    )
    if row_count := observation.get["rows"]:
        logger.log(
            level,
            "%s: %d; see %s",
            description,
            row_count,
            transaction.locations(table)[-1],
        )
    return appended
