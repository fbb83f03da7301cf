"""Reconciliation of the ledger against the manually maintained history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, regexp_replace, when

from quarterbook.conventions import NON_CIVIL_SERVICE
from quarterbook.functions.labels import (
    add_iteration_suffix,
    add_suffix,
    sentinel_fallback,
)
from quarterbook.history.backfill import NUMBER_TYPES, named_rows
from quarterbook.operators.reconcile import Reconciliation, reconcile
from quarterbook.reporting.dimension import Lookups
from quarterbook.reporting.reports import legacy_report
from quarterbook.workspace import materialize_as_table

COMPARISON_KEY = ("series_id", "year", "quarter", "organisation", "original")


def apply_history_naming(report: DataFrame, label_rules: DataFrame) -> DataFrame:
    """Apply the history's naming conventions to a legacy report to avoid false mismatches.

    The history adds an iteration suffix to reused names, and lists an organisation that has left
    the civil service as its own latest successor.
    """
    iterations = label_rules.selectExpr(
        "organisation_name AS organisation", "iterations"
    )
    suffixes = label_rules.selectExpr(
        "organisation_name AS latest_organisation", "latest_suffix"
    )
    organisation = add_iteration_suffix("organisation", "year", "iterations")
    successor = add_suffix("latest_organisation", "latest_suffix")
    latest_organisation = sentinel_fallback(
        successor, NON_CIVIL_SERVICE, col("organisation")
    )
    return (
        report.join(iterations, "organisation", "left")
        .join(suffixes, "latest_organisation", "left")
        .withColumn("organisation", organisation)
        .withColumn("latest_organisation", latest_organisation)
        .select(*report.columns)
    )


def reconcile_history(
    history: DataFrame, ledger: DataFrame, lookups: Lookups
) -> Reconciliation:
    """Compare the history (left) with the ledger's legacy report (right), cell by cell.

    Only series present in the history are compared. Spreadsheets write 120 as "120.0", so a
    trailing ".0" is ignored; any other fractional part is a mismatch.
    """
    history = history.drop("source_file", "row_idx")
    left = named_rows(history).withColumns(
        {name: regexp_replace(name, r"\.0\z", "") for name in NUMBER_TYPES}
    )
    history_series = materialize_as_table(history.select("series_id").distinct())
    in_scope = ledger.join(history_series, "series_id", "left_semi")
    if "id" not in history.columns:
        # Ids are not compared in this case, and they compress poorly. The report's shuffle needs
        # them only to avoid skew from rows with a null organisation_id.
        in_scope = in_scope.withColumn("id", when(isnull("organisation_id"), col("id")))
    right = apply_history_naming(
        legacy_report(in_scope, lookups), lookups.label_rules
    ).withColumns({name: col(name).cast("string") for name in NUMBER_TYPES})
    return reconcile(
        left, right, COMPARISON_KEY, together=("series_id", "organisation")
    )


def describe_comparison(comparison: Reconciliation, counts: DataFrame) -> str:
    """Format the summary `counts` of `comparison` as readable text, summed across all series."""
    totals = (
        counts.groupBy("status", "column_name").agg(F.sum("n").alias("n")).collect()
    )
    lines = sorted(
        f"  {' in '.join(filter(None, (row.status, row.column_name))):<40}{row.n:>14,}"
        for row in totals
    )
    return "\n".join(
        [
            "History (left) against ledger (right), in keys:",
            *lines,
            f"Columns only in the history: {', '.join(comparison.left_only_columns) or 'none'}",
            f"Columns only in the ledger: {', '.join(comparison.right_only_columns) or 'none'}",
        ]
    )
