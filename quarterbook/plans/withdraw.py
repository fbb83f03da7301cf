"""Roll back a ledger load so that its release can be reloaded."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, stack

from quarterbook.conventions import ORIGINAL
from quarterbook.functions.labels import first_matching_label
from quarterbook.functions.periods import (
    is_calendar_quarter,
    period_ordinal,
    year_and_quarter,
)
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.vintages import SERIES_QUARTER_KEYS, is_restated
from quarterbook.plans.notices import quarantine_rows
from quarterbook.sources.store import Transaction
from quarterbook.sources.tables import LEDGER, WITHDRAWN_ROWS
from quarterbook.workspace import materialize_as_table


def get_latest_loads(ledger: DataFrame) -> DataFrame:
    """Return `(series_id, year, quarter)` for each series' latest quarter with original figures."""
    originals = ledger.filter(is_calendar_quarter() & (col("original") == ORIGINAL))
    latest = originals.groupBy("series_id").agg(F.max(period_ordinal()).alias("period"))
    return latest.select("series_id", *year_and_quarter())


def _target_quarters(releases: DataFrame) -> DataFrame:
    """Return the quarters that `releases` write to; `is_new` flags any release's new quarter."""
    stacked_periods = stack(
        lit(2), period_ordinal(), lit(True), period_ordinal() - 1, lit(False)
    )
    return (
        releases.filter(is_calendar_quarter())
        .select("series_id", stacked_periods.alias("period", "is_new"))
        .groupBy("series_id", *year_and_quarter())
        .agg(bool_or("is_new").alias("is_new"))
    )


def withdraw_loads(
    transaction: Transaction, request_id: str, releases: DataFrame | None = None
) -> DataFrame:
    """Delete the ledger rows that conflict with `releases` and return them with a `reason`.

    `releases` has `series_id`, `year` and `quarter` columns and defaults to `get_latest_loads`. All
    rows in those quarters are deleted, along with each previous quarter's restatements. Only the
    affected partitions are rewritten. `request_id` is an idempotency key committed with the
    withdrawal: reusing it returns the same rows and deletes nothing, so a retry cannot withdraw an
    older load.
    """
    idempotency_key = f"withdrawal:{request_id}"
    if idempotency_key not in transaction.marks:
        releases = (
            get_latest_loads(transaction.read(LEDGER)) if releases is None else releases
        )
        target_quarters = materialize_as_table(_target_quarters(releases))
        is_new = col("is_new")
        reason = first_matching_label(
            {"new_quarter": is_new, "restatement": ~is_new & is_restated()}
        )
        existing = transaction.read_around(LEDGER, target_quarters)
        classified = skew_splittable_join(
            existing, target_quarters, SERIES_QUARTER_KEYS, "left"
        ).withColumn("reason", reason)
        withdrawn = classified.filter(isnotnull("reason")).withColumn(
            "request", lit(request_id)
        )
        quarantine_rows(
            transaction,
            WITHDRAWN_ROWS,
            withdrawn,
            "Ledger rows withdrawn",
            logging.INFO,
        )
        transaction.replace_partitions(
            LEDGER, classified.filter(isnull("reason")), target_quarters
        )
        transaction.marks[idempotency_key] = transaction.version + 1
    return (
        transaction.read(WITHDRAWN_ROWS)
        .filter(col("request") == request_id)
        .drop("request")
    )
