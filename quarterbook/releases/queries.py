"""Release queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.releases import admission, layout, restatements, sheets, upkeep
from quarterbook.sources.inputs import read_table, read_tables


def _read_releases(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "release_manifest", "release_sheets")


def latest_listed_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last listed release per series, which the quarterly job will try to load."""
    latest = admission.select_latest_releases(
        read_table(spark, data_dir, "release_manifest")
    )
    return latest.select(
        "series_id", "release_id", "year", "quarter", "source_file", "sheet_name"
    )


def release_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, quarters, column headers and first group of every sheet."""
    return sheets.parse_sheet_headers(read_table(spark, data_dir, "release_sheets"))


def clean_release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of every listed sheet, with names cleaned by that release's rules."""
    return sheets.extract_data_rows(*_read_releases(spark, data_dir))


def release_vintage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ledger rows each release would produce, whether or not it can be loaded."""
    organisations = read_table(spark, data_dir, "organisations")
    return sheets.build_vintage_rows(*_read_releases(spark, data_dir), organisations)


def release_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each release would duplicate a quarter or restatement already in the ledger."""
    entries = sheets.get_dated_entries(*_read_releases(spark, data_dir))
    checked = admission.check_release_conflicts(
        entries, read_table(spark, data_dir, "staff_ledger")
    )
    return checked.select(
        "release_id", "series_id", "new_quarter_rows", "restated_rows", "may_load"
    )


def release_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load would silently drop, null out, duplicate or leave unmatched."""
    organisations = read_table(spark, data_dir, "organisations")
    return upkeep.release_warnings(*_read_releases(spark, data_dir), organisations)


def release_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisation names added or dropped between consecutive releases of a series."""
    return upkeep.roster_changes(*_read_releases(spark, data_dir))


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarters each series has skipped, reissued, or listed late or out of order."""
    return upkeep.release_calendar(read_table(spark, data_dir, "release_manifest"))


def infer_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the header, name and figure positions of each sheet and flag layout drift."""
    return layout.infer_layouts(*_read_releases(spark, data_dir))


def infer_redesigned_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the header, name and figure positions of the sheets that publishers redesigned."""
    tables = read_tables(spark, data_dir, "release_manifest", "redesigned_sheets")
    return layout.infer_layouts(*tables)


def restatement_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger figures that each release revises, with original and restated values."""
    reference_tables = read_tables(spark, data_dir, "organisations", "staff_ledger")
    return restatements.restatement_preview(
        *_read_releases(spark, data_dir), *reference_tables
    )


def reissue_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and figures each reissue changes, to help decide whether to reload it."""
    return restatements.reissue_differences(*_read_releases(spark, data_dir))
