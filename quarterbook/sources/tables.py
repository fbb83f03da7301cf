"""Definitions of the tables that jobs write to a store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.operators.grouping import first_per_group
from quarterbook.operators.vintages import SERIES_QUARTER_KEYS, preferred_vintage
from quarterbook.sources.schemas import (
    HISTORY_FIGURE_COLUMNS,
    INPUT_SCHEMAS,
    LEDGER_SCHEMA,
)
from quarterbook.sources.store import Table

# Identifies a ledger row's source row in a release or history file. Null if unknown.
PROVENANCE_SCHEMA = "release_id bigint, source_file string, row_idx bigint"

LEDGER = Table("ledger", f"{LEDGER_SCHEMA}, {PROVENANCE_SCHEMA}", by_quarter=True)

LOAD_LOG = Table(
    "load_log",
    "release_id bigint, series_id bigint, source_file string, status string, failed_check string, "
    "detail string, original_rows bigint, restated_rows bigint, unresolved_rows bigint, "
    "unresolved_restated_rows bigint, dry_run boolean, logged_at timestamp",
)
UNRESOLVED_NAMES = Table(
    "unresolved_names",
    "series_id bigint, organisation_name string, reason string, n_rows bigint, "
    "first_period int, last_period int, max_headcount int",
)
UNRESOLVED_ON_LOAD = Table(
    "unresolved_on_load",
    "series_id bigint, release_id bigint, row_idx bigint, year smallint, quarter tinyint, "
    "organisation_name string",
)
DECODED_SHEETS = Table("decoded_sheets", INPUT_SCHEMAS["release_sheets"])
REFUSED_FILES = Table(
    "refused_files", "source_file string, sheet_name string, problem string"
)
REJECTED_HISTORY = Table(
    "rejected_history",
    "series_id bigint, source_file string, row_idx bigint, "
    + "".join(f"{column} string, " for column in HISTORY_FIGURE_COLUMNS)
    + "reason string",
)
REPLACED_SLICES = Table(
    "replaced_slices",
    "series_id bigint, year smallint, quarter tinyint, original string, release_id bigint, "
    "removed_rows bigint, added_rows bigint",
)
RESOLVED_ROWS = Table("resolved_rows", LEDGER_SCHEMA)
REMOVED_COPIES = Table("removed_copies", f"{LEDGER_SCHEMA}, kept_id string")
WITHDRAWN_ROWS = Table(
    "withdrawn_rows", f"{LEDGER_SCHEMA}, reason string, request string"
)
OVERSIZED_ROWS = Table("oversized_rows", LEDGER_SCHEMA)

REPORT_SCHEMA = (
    "id string, series_id bigint, year smallint, quarter tinyint, organisation string, "
    "organisation_type string, departmental_group string, core_department string, "
    "latest_organisation string, latest_departmental_group string, original string, "
    "headcount int, fte int"
)

# Column headers expected by downstream spreadsheets and pivot tables.
REPORT_HEADINGS = {
    "id": "ID",
    "series_id": "Series",
    "year": "Year",
    "quarter": "Quarter",
    "organisation": "Organisation",
    "organisation_type": "Organisation type",
    "departmental_group": "Departmental group",
    "core_department": "Core department",
    "latest_organisation": "Latest organisation",
    "latest_departmental_group": "Latest departmental group",
    "original": "Original",
    "headcount": "Headcount",
    "fte": "FTE",
}

# Standard CSV that preserves names exactly: quotes are doubled and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPORT = Table("report", REPORT_SCHEMA)
REPORT_CSV = Table(
    "report_csv",
    ", ".join(f"`{heading}` string" for heading in REPORT_HEADINGS.values()),
    format="csv",
    options=CSV_OPTIONS,
)
# Hex IDs make up half of this table. Snappy cannot compress them, but Zstandard halves their size.
REPORT_BY_QUARTER = Table(
    "report_by_quarter",
    REPORT_SCHEMA,
    by_quarter=True,
    years_together=True,
    options={"compression": "zstd"},
)
REPORT_CHANGES = Table(
    "report_changes",
    REPORT_SCHEMA.removeprefix("id string, ") + ", change string, copies bigint",
)

DIFFERENCES = Table(
    "differences",
    "series_id bigint, year string, quarter string, organisation string, original string, "
    "status string, column_name string, left_value string, right_value string",
)
DIFFERENCE_COUNTS = Table(
    "difference_counts", "series_id bigint, status string, column_name string, n bigint"
)


def _select_preferred_rows(rows: DataFrame) -> DataFrame:
    return preferred_vintage(rows).drop("candidates")


def _select_latest_totals(rows: DataFrame) -> DataFrame:
    with_age_df = rows.withColumn("age", -col("version"))
    latest_df = first_per_group(
        with_age_df, [*SERIES_QUARTER_KEYS, "group_id"], ["age"]
    )
    return latest_df.filter("members > 0").select(*rows.columns)


CURRENT_FIGURES = Table(
    "current_figures", LEDGER_SCHEMA, by_quarter=True, settle=_select_preferred_rows
)
COUNTED_FIGURES = Table(
    "counted_figures", LEDGER_SCHEMA, by_quarter=True, settle=_select_preferred_rows
)
GROUP_TOTALS = Table(
    "group_totals",
    "series_id bigint, group_id string, year int, quarter int, members bigint, "
    "headcount bigint, fte bigint, version bigint",
    by_quarter=True,
    settle=_select_latest_totals,
)
PAIRABLE_ROWS = Table(
    "pairable_rows",
    "id string, series_id bigint, organisation_id string, year int, quarter int, "
    "headcount int, fte int, original string",
    by_quarter=True,
)
REVISION_PAIRS = Table(
    "revision_pairs",
    "original_id string, restated_id string, series_id bigint, organisation_id string, year int, "
    "quarter int, original_headcount int, restated_headcount int, original_fte int, "
    "restated_fte int",
)
FILE_LOG = Table(
    "file_log",
    "source_file string, series_id bigint, release_id bigint, status string, "
    "appended_rows bigint, unresolved_rows bigint",
)
FILE_FINGERPRINTS = Table(
    "file_fingerprints",
    "source_file string, series_id bigint, kind string, received_at timestamp_ntz, "
    "week_start date, size bigint, digest string",
    by_series=True,
)
WEEKLY_ARRIVALS = Table(
    "weekly_arrivals",
    "kind string, week_start date, n_files bigint, n_bytes bigint, n_series bigint, repeats bigint",
)

QUARTER_SKETCHES = Table(
    "quarter_sketches",
    "year int, quarter int, n_rows bigint, organisations binary, names binary",
)
NAME_MATCH_MODEL = Table("name_match_model", "feature string, weight double")

STORED_TABLES = {
    item.name: item for item in list(globals().values()) if isinstance(item, Table)
}
