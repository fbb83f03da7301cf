"""Audits of the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from quarterbook.conventions import ORIGINAL, RESTATED, TOTAL_ROW
from quarterbook.functions.figures import sum_or_zero
from quarterbook.functions.labels import explode_matching_labels, first_matching_label
from quarterbook.functions.periods import (
    OPEN_END,
    OPEN_START,
    interval_bounds,
    is_calendar_quarter,
    period_ordinal,
)
from quarterbook.operators.grouping import (
    semi_join,
    first_per_group,
    null_safe_join,
    find_frequent_keys,
)
from quarterbook.operators.temporal import (
    interval_join,
    resolve_entity_id,
    build_timeline,
)
from quarterbook.operators.vintages import (
    SERIES_QUARTER_KEYS,
    choose_vintage,
    preferred_vintage,
)
from quarterbook.sources.schemas import LEDGER_COLUMNS
from quarterbook.workspace import materialize_as_table

# A load writes one row per name, quarter and vintage; duplicates match on all content columns too.
ROW_KEY = ("organisation_name", *SERIES_QUARTER_KEYS, "original")
CONTENT_COLUMNS = ("organisation_id", *ROW_KEY, "headcount", "fte")


def deduplicate_rows(ledger: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in id, keeping the lowest id and counting `copies`."""
    return first_per_group(ledger, CONTENT_COLUMNS, ["id"], count("*").alias("copies"))


def find_duplicate_rows(ledger: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the rows dropped by `deduplicate_rows`, with their match in `deduped` as `kept_id`."""
    duplicated = deduped.filter("copies > 1").select(
        *CONTENT_COLUMNS, col("id").alias("kept_id")
    )
    matches = null_safe_join(
        ledger, materialize_as_table(duplicated), CONTENT_COLUMNS, "inner"
    )
    return matches.filter("id != kept_id")


def flag_conflicts(deduped: DataFrame) -> DataFrame:
    """Flag rows as `conflicting` if another distinct row has the same name, quarter and vintage."""
    conflicts = find_frequent_keys(deduped, ROW_KEY).withColumn(
        "conflicting", lit(True)
    )
    return null_safe_join(deduped, conflicts, ROW_KEY, "left").fillna(
        False, ["conflicting"]
    )


def unresolved_names(ledger: DataFrame, organisations: DataFrame) -> DataFrame:
    """Summarise names without an organisation id by `reason`, with period range and max headcount.

    The reason is `unknown_name`, `no_period`, `outside_validity` (no organisation had the name in
    that period), `ambiguous` (several did) or `now_resolvable`.
    """
    name_keys = ["series_id", "organisation_name"]
    registered_names = organisations.selectExpr(
        "series_id", "name AS organisation_name", "true AS registered"
    ).distinct()
    unmatched = (
        ledger.filter(isnull("organisation_id"))
        .groupBy(*name_keys, "year", "quarter")
        .agg(count("*").alias("n_rows"), F.max("headcount").alias("headcount"))
    )
    period = period_ordinal()
    match_count = coalesce("holders", lit(0))
    reason = first_matching_label(
        {
            "unknown_name": isnull("registered"),
            "no_period": period.isNull(),
            "outside_validity": match_count == 0,
            "ambiguous": match_count > 1,
        },
        otherwise="now_resolvable",
    )
    return (
        resolve_entity_id(unmatched, organisations)
        .join(registered_names, name_keys, "left")
        .groupBy(*name_keys, reason.alias("reason"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
            F.max("headcount").alias("max_headcount"),
        )
    )


def preferred_vintage_by_name(ledger: DataFrame) -> DataFrame:
    """Return preferred-vintage rows with an `in_report` flag, keeping unmatched names separate.

    The published report includes only one unmatched row per series and quarter.
    """
    unmatched = ledger.filter(isnull("organisation_id")).select(*ROW_KEY, "id")
    reported = choose_vintage(unmatched, SERIES_QUARTER_KEYS).selectExpr(
        "id", "true AS in_report"
    )
    preferred = preferred_vintage(ledger.select(*LEDGER_COLUMNS), null_keys="by_name")
    by_id = preferred.filter(isnotnull("organisation_id")).withColumn(
        "in_report", lit(True)
    )
    by_name = preferred.filter(isnull("organisation_id")).join(reported, "id", "left")
    return by_id.unionByName(by_name.fillna(False, ["in_report"]))


def _find_value_problems(ledger: DataFrame) -> DataFrame:
    headcount, fte = col("headcount"), col("fte")
    checks = {
        "bad_period": ~is_calendar_quarter(),
        "bad_vintage": isnull("original") | ~col("original").isin(ORIGINAL, RESTATED),
        "no_figures": headcount.isNull() & fte.isNull(),
        "negative_figure": least(headcount, fte) < 0,
        "fte_above_headcount": fte > headcount,
    }
    return ledger.select(
        "id", "series_id", explode_matching_labels(checks).alias("problem")
    )


def _find_register_problems(
    ledger: DataFrame, organisations: DataFrame, group_spells: DataFrame
) -> DataFrame:
    """Check rows against one register timeline per organisation, so the ledger is joined once."""
    keys = ["organisation_id"]
    counters = ["known", "alive", "has_spells", "in_spell"]

    def build_intervals(
        df: DataFrame, unbounded_counter: str, bounded_counter: str
    ) -> DataFrame:
        open_bounds = (
            lit(-OPEN_END).alias("start_period"),
            lit(OPEN_END).alias("end_period"),
        )
        return df.select(
            *keys, *open_bounds, lit(unbounded_counter).alias("counter")
        ).union(df.select(*keys, *interval_bounds(), lit(bounded_counter)))

    intervals = build_intervals(
        organisations.withColumnRenamed("id", *keys), "known", "alive"
    ).union(build_intervals(group_spells, "has_spells", "in_spell"))
    with_counters = intervals.selectExpr(
        "*", *(f"int(counter = '{c}') AS {c}" for c in counters)
    )
    has_valid_period = is_calendar_quarter()
    joined = interval_join(
        ledger.filter(isnotnull(*keys)),
        build_timeline(with_counters, keys, counters).filter("known > 0"),
        keys,
        coalesce(period_ordinal(), lit(OPEN_START)),
    )
    checks = {
        "unknown_organisation": isnull("known"),
        "outside_validity": has_valid_period & expr("alive = 0"),
        "outside_spells": has_valid_period & expr("has_spells > 0 AND in_spell = 0"),
    }
    return joined.select(
        "id", "series_id", explode_matching_labels(checks).alias("problem")
    )


def find_integrity_problems(
    ledger: DataFrame, organisations: DataFrame, group_spells: DataFrame
) -> DataFrame:
    """Run value, unique key and register checks, returning one row per ledger row and `problem`."""
    duplicate_key_rows = semi_join(ledger, find_frequent_keys(ledger, ROW_KEY))
    return (
        _find_value_problems(ledger)
        .union(duplicate_key_rows.select("id", "series_id", lit("repeated_key")))
        .union(_find_register_problems(ledger, organisations, group_spells))
    )


def total_row_check(ledger: DataFrame) -> DataFrame:
    """Reconcile each published total with the sum of organisations in its quarter and vintage.

    Names loaded more than once are deduplicated, keeping the row with the lowest id.
    """
    deduped = first_per_group(
        ledger.select(*ROW_KEY, "id", "headcount", "fte"), ROW_KEY, ["id"]
    )
    is_total = col("organisation_name") == TOTAL_ROW
    aggregates = [count_if(~is_total).alias("bodies")]
    for figure in ("headcount", "fte"):
        published_total = F.max(when(is_total, col(figure)))
        computed_total = sum_or_zero(when(~is_total, col(figure)))
        aggregates += [
            published_total.alias(f"total_{figure}"),
            computed_total.alias(f"summed_{figure}"),
            (published_total - computed_total).alias(f"{figure}_gap"),
        ]
    period_cols = [col(name).cast("int").alias(name) for name in ("year", "quarter")]
    return deduped.groupBy("series_id", *period_cols, "original").agg(*aggregates)
