"""Explicit schemas for the input tables. Schemas are never inferred on read."""

PERIOD_BOUNDS_SCHEMA = (
    "start_year int, start_quarter int, end_year int, end_quarter int"
)

LEDGER_SCHEMA = (
    "id string, series_id bigint, year smallint, quarter tinyint, organisation_id string, "
    "organisation_name string, headcount int, fte int, original string"
)
LEDGER_COLUMNS = tuple(field.split()[0] for field in LEDGER_SCHEMA.split(", "))

# Columns of a manually maintained history: the figures and the columns manually derived from them.
HISTORY_FIGURE_COLUMNS = (
    "year",
    "quarter",
    "organisation",
    "headcount",
    "fte",
    "original",
)
HISTORY_DERIVED_COLUMNS = (
    "release_number",
    "departmental_group",
    "organisation_type",
    "managed",
    "census",
    "ministerial_department",
    "department_or_agency",
    "latest_organisation",
    "latest_departmental_group",
)
HISTORY_COLUMNS = HISTORY_FIGURE_COLUMNS + HISTORY_DERIVED_COLUMNS

INPUT_SCHEMAS = {
    "staff_ledger": LEDGER_SCHEMA,
    "release_manifest": (
        "release_id bigint, series_id bigint, entry_idx int, year int, quarter int, "
        "source_file string, sheet_name string, expected_title string, "
        "expected_first_group string, na_values array<string>, name_removals array<string>, "
        "name_replacements array<struct<old_text: string, new_text: string>>, "
        "listed_at timestamp_ntz"
    ),
    "release_sheets": "release_id bigint, row_idx bigint, cells array<string>",
    "redesigned_sheets": "release_id bigint, row_idx bigint, cells array<string>",
    "workbook_files": (
        "source_file string, series_id bigint, kind string, received_at timestamp_ntz, "
        "content binary"
    ),
    "collated_history": "series_id bigint, "
    + ", ".join(f"{c} string" for c in HISTORY_COLUMNS),
    "organisations": f"id string, series_id bigint, name string, type string, {PERIOD_BOUNDS_SCHEMA}",
    "core_flags": "organisation_id string, is_core_department int",
    "group_spells": (
        "organisation_id string, organisation_name string, group_id string, group_name string, "
        f"group_short_name string, {PERIOD_BOUNDS_SCHEMA}"
    ),
    "latest_successors": (
        "organisation_id string, latest_organisation_name string, "
        "latest_organisation_short_name string, latest_determinate_organisation_name string, "
        "latest_determinate_organisation_short_name string"
    ),
    "organisation_links": (
        "predecessor_id string, successor_id string, link_type string, year int, quarter int"
    ),
    "name_reviews": (
        "review_id bigint, series_id bigint, reported_name string, organisation_id string, "
        "is_match boolean, raised_at timestamp_ntz"
    ),
    "label_rules": (
        "organisation_name string, group_label string, type_label string, latest_suffix string, "
        "iterations array<struct<from_year: int, to_year: int, suffix: string>>"
    ),
}
