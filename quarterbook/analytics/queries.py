"""Ledger analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics import estimates, groups, organisations, revisions, series
from quarterbook.sources.inputs import read_table, read_tables
from quarterbook.sources.ledger import create_empty_store
from quarterbook.sources.tables import QUARTER_SKETCHES


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff_ledger")


def _read_ledger_and_spells(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "staff_ledger", "group_spells")


def organisation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's FTE, quarterly and yearly change, and rolling annual mean."""
    return organisations.organisation_growth(_read_ledger(spark, data_dir))


def largest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten year-over-year FTE increases and decreases per quarter."""
    return organisations.largest_movers(_read_ledger(spark, data_dir))


def staffing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-quarter spikes and dips in headcount."""
    return organisations.staffing_spikes(_read_ledger(spark, data_dir))


def filled_staffing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled quarterly FTE history for each organisation."""
    return organisations.fill_panel_gaps(_read_ledger(spark, data_dir))


def peak_and_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's peak FTE, maximum drawdown and longest streak of declines."""
    return organisations.peak_and_trough(_read_ledger(spark, data_dir))


def seasonally_adjusted_fte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's seasonally adjusted FTE."""
    return organisations.seasonally_adjust_fte(_read_ledger(spark, data_dir))


def staffing_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's fitted growth rate and one-year projection."""
    return organisations.staffing_trends(_read_ledger(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters between each organisation's reported headcounts."""
    return organisations.reporting_gaps(_read_ledger(spark, data_dir))


def group_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly staff totals per departmental group, counting each organisation once."""
    return groups.group_quarter_totals(*_read_ledger_and_spells(spark, data_dir))


def group_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each group's quarterly FTE change into growth, transfers, entries and exits."""
    return groups.group_change_breakdown(*_read_ledger_and_spells(spark, data_dir))


def group_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the organisations and staff transferred between groups in each quarter."""
    return groups.group_transfer_flows(*_read_ledger_and_spells(spark, data_dir))


def size_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure staff concentration across organisations per series and quarter."""
    return series.size_concentration(_read_ledger(spark, data_dir))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a staffing index per series that excludes the effect of reorganisations."""
    return series.like_for_like_index(_read_ledger(spark, data_dir))


def figures_as_known_at(
    spark: SparkSession, data_dir: str, year: int = 2022, quarter: int = 4
) -> DataFrame:
    """Return the figures as of a past release alongside the current preferred figures."""
    return revisions.figures_as_known_at(_read_ledger(spark, data_dir), year, quarter)


def revision_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, size and direction of revisions to original headcounts."""
    return revisions.revision_statistics(_read_ledger(spark, data_dir))


def approx_distinct_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct organisations and names by quarter, year and overall from saved sketches."""
    with create_empty_store(spark).transaction() as transaction:
        sketches = estimates.build_quarterly_sketches(_read_ledger(spark, data_dir))
        return estimates.estimate_distinct_counts(
            transaction.append(QUARTER_SKETCHES, sketches)
        )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate organisation size quantiles by type and quarter."""
    return estimates.size_quantiles(
        *read_tables(spark, data_dir, "staff_ledger", "organisations")
    )
