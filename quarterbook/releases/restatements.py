"""Compare releases against previously published figures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterbook.conventions import ORIGINAL, STANDARD_LAYOUT, SheetLayout
from quarterbook.operators.grouping import (
    first_per_group,
    skew_splittable_join,
    with_previous_value,
)
from quarterbook.operators.reconcile import reconcile
from quarterbook.operators.vintages import SERIES_QUARTER_KEYS, is_restated
from quarterbook.releases.admission import MANIFEST_ORDER
from quarterbook.releases.sheets import extract_data_rows, build_vintage_rows
from quarterbook.workspace import materialize_as_table


def restatement_preview(
    manifest: DataFrame,
    sheets: DataFrame,
    organisations: DataFrame,
    ledger: DataFrame,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the sheet rows whose restated figures differ from the originals in the ledger.

    Rows are matched by name. If the original was loaded more than once, the lowest id is used.
    """
    join_keys = ["organisation_name", *SERIES_QUARTER_KEYS]
    rows = build_vintage_rows(manifest, sheets, organisations, layout)
    originals = ledger.filter(col("original") == ORIGINAL).selectExpr(
        *join_keys,
        "id AS original_id",
        "headcount AS original_headcount",
        "fte AS original_fte",
    )
    deduplicated_originals = first_per_group(originals, join_keys, ["original_id"])
    return (
        skew_splittable_join(
            rows.filter(is_restated()), deduplicated_originals, join_keys
        )
        .filter("NOT (headcount <=> original_headcount AND fte <=> original_fte)")
        .selectExpr(
            "release_id",
            "row_idx",
            *SERIES_QUARTER_KEYS,
            "organisation_id",
            "organisation_name",
            "original_id",
            "original_headcount",
            "headcount AS restated_headcount",
            "original_fte",
            "fte AS restated_fte",
        )
    )


def reissue_differences(
    manifest: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compare each reissue with the previous sheet listed for the same series and quarter.

    A name is "dropped", "added" or, if duplicated in either sheet, "repeated". A figure whose text
    differs is "changed", with its `column_name`, `earlier_value` and `reissued_value`.
    """
    releases = (
        manifest.join(sheets.select("release_id").distinct(), "release_id")
        .dropna(subset=SERIES_QUARTER_KEYS)
        .select(*SERIES_QUARTER_KEYS, *MANIFEST_ORDER)
    )
    reissues = materialize_as_table(
        with_previous_value(releases, SERIES_QUARTER_KEYS, *MANIFEST_ORDER).dropna()
    )
    release_ids = reissues.selectExpr(
        "explode(array(release_id, previous_release_id)) AS release_id"
    )
    entries = manifest.join(release_ids, "release_id", "left_semi")
    rows = materialize_as_table(
        extract_data_rows(entries, sheets, layout).withColumnRenamed(
            "release_id", "sheet_id"
        )
    )
    keys = ["series_id", "release_id", "previous_release_id", "organisation_name"]
    previous_rows, reissued_rows = (
        reissues.join(rows, col(id_col) == col("sheet_id")).select(
            *keys, *layout.figure_cells
        )
        for id_col in ("previous_release_id", "release_id")
    )
    status_map = {
        "left_only": "dropped",
        "right_only": "added",
        "duplicate_key": "repeated",
        "mismatch": "changed",
    }
    diff = (
        reconcile(previous_rows, reissued_rows, keys)
        .differences()
        .replace(status_map, subset="status")
    )
    return diff.toDF(*keys, "change", "column_name", "earlier_value", "reissued_value")
