"""Non-blocking data quality reports for maintainers of the manifest and organisation register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    last_day,
    lit,
    make_date,
    sequence,
    when,
)

from quarterbook.conventions import ORIGINAL, STANDARD_LAYOUT, SheetLayout
from quarterbook.functions.labels import explode_matching_labels
from quarterbook.functions.periods import (
    is_calendar_quarter,
    period_ordinal,
    year_and_quarter,
)
from quarterbook.operators.grouping import (
    first_per_group,
    skew_splittable_join,
    with_previous_value,
)
from quarterbook.releases.admission import MANIFEST_ORDER
from quarterbook.releases.sheets import (
    PERIOD_COLUMNS,
    get_dated_entries,
    read_rows,
    split_vintages,
)
from quarterbook.workspace import materialize_as_table


def _lost_figure_warnings(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    previous_figure = coalesce("previous_headcount", "previous_fte")
    is_skipped = ~col("is_data") & (col("row_idx") >= layout.first_body_row)
    warning = explode_matching_labels(
        {
            "dropped_figures": is_skipped
            & coalesce("new_fte", previous_figure).isNotNull(),
            "empty_restatement": col("is_data") & previous_figure.isNull(),
        }
    )
    return rows.select(
        "release_id", "row_idx", warning.alias("warning"), "organisation_name"
    )


def _duplicate_name_warnings(rows: DataFrame) -> DataFrame:
    data_rows = rows.filter("is_data")
    keys = ["release_id", "organisation_name"]
    counts = data_rows.groupBy(*keys).agg(
        F.min("row_idx").alias("first_row"), count("*").alias("n")
    )
    duplicates = skew_splittable_join(data_rows, counts.filter("n > 1"), keys).filter(
        "row_idx > first_row"
    )
    return duplicates.select(
        "release_id", "row_idx", lit("repeated_name"), "organisation_name"
    )


def _unresolved_name_warnings(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    label = when(col("original") == ORIGINAL, "unresolved_new").otherwise(
        "unresolved_previous"
    )
    return (
        split_vintages(rows, organisations)
        .filter("year IS NOT NULL AND organisation_id IS NULL")
        .select("release_id", "row_idx", label, "organisation_name")
    )


def release_warnings(
    manifest: DataFrame,
    sheets: DataFrame,
    organisations: DataFrame,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return warnings for rows a load would silently drop, null out, duplicate or leave unmatched.

    - `dropped_figures`: the row has figures but no new headcount, so it is not a data row.
    - `empty_restatement`: the row's null restatement would supersede last quarter's figures.
    - `period_gap`: the restated quarter does not immediately precede the new one.
    - `repeated_name`: an earlier row of the sheet has the same name.
    - `unresolved_new`, `unresolved_previous`: the register has no unique match for that quarter.
    """
    entries = get_dated_entries(manifest, sheets, layout)
    cols = (
        "series_id",
        "release_id",
        "row_idx",
        "is_data",
        "organisation_name",
        *PERIOD_COLUMNS,
    )
    named_rows = read_rows(entries, sheets, layout).filter(isnotnull("name_cell"))
    rows = materialize_as_table(named_rows.select(*cols, *layout.figure_cells))
    gaps = entries.filter("previous_period != new_period - 1").select(
        "release_id", lit(layout.label_row), lit("period_gap"), lit(None)
    )
    return (
        _lost_figure_warnings(rows, layout)
        .union(gaps)
        .union(_duplicate_name_warnings(rows))
        .union(_unresolved_name_warnings(rows, organisations))
    )


def roster_changes(
    manifest: DataFrame, sheets: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the names each release adds or drops since its series' previous non-empty release."""
    entry_cols = ["series_id", *MANIFEST_ORDER]
    data_rows = read_rows(manifest, sheets, layout).filter("is_data")
    rosters = materialize_as_table(data_rows.select(*entry_cols, "organisation_name"))
    release_pairs = (
        with_previous_value(
            rosters.select(*entry_cols).distinct(), ["series_id"], *MANIFEST_ORDER
        )
        .filter(isnotnull("previous_release_id"))
        .withColumn("roster_id", explode(array("release_id", "previous_release_id")))
    )
    # Use a sort-merge join: repeated names compress so well that Spark would broadcast all rosters.
    names = rosters.selectExpr("release_id AS roster_id", "organisation_name").hint(
        "merge"
    )
    is_current = col("roster_id") == col("release_id")
    group_keys = ["series_id", "release_id", "previous_release_id", "organisation_name"]
    return (
        release_pairs.join(names, "roster_id")
        .groupBy(*group_keys)
        .agg(bool_or(is_current).alias("now"), bool_or(~is_current).alias("before"))
        .filter("now != before")
        .select(
            *group_keys, when(col("now"), "added").otherwise("dropped").alias("change")
        )
    )


def release_calendar(manifest: DataFrame) -> DataFrame:
    """Return listing details for every quarter from each series' first listed quarter to its last.

    `lag_days` is the time from quarter end to the quarter's first entry, which is `out_of_order`
    if a later quarter precedes it in the manifest. Unlisted quarters have 0 `entries`.
    """
    entries = manifest.filter(is_calendar_quarter()).select(
        "series_id",
        period_ordinal().alias("listed_period"),
        *MANIFEST_ORDER,
        "listed_at"
    )
    quarters = first_per_group(
        entries,
        ["series_id", "listed_period"],
        MANIFEST_ORDER,
        count("*").alias("entries"),
    )
    window = Window.partitionBy("series_id").orderBy(desc("listed_period"))
    listed_period = col("listed_period")
    end_period = coalesce(lag(listed_period).over(window) - 1, listed_period)
    calendar = quarters.withColumns(
        {
            "until": end_period,
            "out_of_order": F.min("entry_idx").over(window) < col("entry_idx"),
        }
    ).withColumn("period", explode(sequence(listed_period, "until")))

    year, quarter = year_and_quarter()
    is_listed = col("period") == listed_period
    lag_days = datediff("listed_at", last_day(make_date(year, quarter * 3, lit(1))))
    return calendar.select(
        "series_id",
        year,
        quarter,
        when(is_listed, col("entries")).otherwise(0).alias("entries"),
        when(is_listed, col("release_id")).alias("first_release_id"),
        when(is_listed, lag_days).alias("lag_days"),
        when(is_listed, col("out_of_order")).alias("out_of_order"),
    )
