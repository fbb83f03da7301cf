"""Analysis of revisions between original and restated figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    struct,
    try_divide,
    when,
)

from quarterbook.functions.periods import year_and_quarter, year_of
from quarterbook.operators.vintages import (
    BODY_KEYS,
    PREFERENCE_ORDER,
    headcount_pairs,
    is_restated,
    filter_resolved_rows,
)


def figures_as_known_at(ledger: DataFrame, year: int, quarter: int) -> DataFrame:
    """Return the figures as of the release for `year` and `quarter`, alongside current values.

    The ledger has no load timestamps and needs none: a quarter is restated in the next release.
    """
    as_of = year * 4 + quarter
    resolved = filter_resolved_rows(ledger.filter(col("year") <= year)).filter(
        col("period") <= as_of
    )
    is_published = col("period") + is_restated().cast("int") <= as_of
    candidate = struct(*PREFERENCE_ORDER, "original", "headcount", "fte")
    return (
        resolved.withColumn("unrestated", ~is_restated())
        .groupBy(*BODY_KEYS, "period")
        .agg(
            F.min(when(is_published, candidate)).alias("then"),
            F.min(candidate).alias("now"),
        )
        .filter(isnotnull("then"))
        .select(
            "then.id",
            "series_id",
            "organisation_id",
            *year_and_quarter(),
            "then.original",
            "then.headcount",
            "then.fte",
            col("now.headcount").alias("current_headcount"),
            col("now.fte").alias("current_fte"),
        )
    )


def revision_statistics(ledger: DataFrame) -> DataFrame:
    """Summarise the frequency, size and direction of headcount revisions per series and year."""
    original_headcount = col("original_headcount").cast("long")
    revision = col("restated_headcount") - original_headcount
    return (
        headcount_pairs(ledger)
        .groupBy("series_id", year_of("period").alias("year"))
        .agg(
            count("*").alias("pairs"),
            count_if(revision > 0).alias("raised"),
            count_if(revision < 0).alias("lowered"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_absolute_revision"),
            F.max(F.abs(revision)).alias("max_absolute_revision"),
            try_divide(F.sum(F.abs(revision)), F.sum(F.abs(original_headcount))).alias(
                "relative_revision"
            ),
        )
    )
