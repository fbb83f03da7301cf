"""Series-level metrics. Each series is pre-aggregated before a window sorts it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    least,
    lit,
    product,
    when,
)

from quarterbook.functions.figures import sum_or_zero
from quarterbook.functions.periods import year_and_quarter
from quarterbook.operators.histories import history_window
from quarterbook.operators.vintages import filter_positive_fte

TOP_N_ORGANISATIONS = 5


def size_concentration(ledger: DataFrame) -> DataFrame:
    """Compute each quarter's median FTE, top-five share and Herfindahl-Hirschman index.

    The exact median and top five are derived from a histogram of organisations by FTE, whose
    size is bounded by the range of FTE values rather than by the number of organisations.
    """
    fte = col("fte")
    org_count = col("bodies")
    larger_count = col("larger")
    size_window = Window.partitionBy("series_id", "period").orderBy(fte.desc())
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        filter_positive_fte(ledger)
        .groupBy("series_id", "period", "fte")
        .agg(count("*").alias("bodies"))
        .withColumns(
            {
                "larger": F.sum(org_count).over(size_window) - org_count,
                "all_bodies": F.sum(org_count).over(full_window),
            }
        )
    )

    def fte_at_rank(rank: Column) -> Column:
        return F.max(when(larger_count + org_count >= rank, fte)).cast("double")

    median_rank = (col("all_bodies") + 1) / 2
    total_fte = F.sum(fte * org_count)
    top_n_count = greatest(least(org_count, TOP_N_ORGANISATIONS - larger_count), lit(0))
    metrics = {
        "bodies": F.sum(org_count),
        "total_fte": total_fte,
        "median_fte": (fte_at_rank(floor(median_rank)) + fte_at_rank(ceil(median_rank)))
        / 2,
        "top5_share": F.sum(fte * top_n_count) / total_fte,
        "concentration": F.sum(F.pow(fte, 2) * org_count) / F.pow(total_fte, 2),
    }
    return (
        histogram.groupBy("series_id", "period")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("series_id", *year_and_quarter(), *metrics)
    )


def like_for_like_index(ledger: DataFrame) -> DataFrame:
    """Compute a chain-linked FTE index (base 100) per series, unaffected by reorganisations.

    Each link compares successive reported quarters of a series, using only organisations in both.
    """
    period_pairs = (
        filter_positive_fte(ledger)
        .withColumns(
            {
                "period_then": lag("period").over(history_window()),
                "fte_then": lag("fte").over(history_window()),
            }
        )
        .groupBy("series_id", "period", "period_then")
        .agg(
            count("*").alias("bodies"),
            F.sum("fte").alias("now"),
            F.sum("fte_then").alias("then"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("period")
    prev_period = F.max("period").over(
        series_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_ratio = product(coalesce("link_ratio", lit(1))).over(series_window)

    def matched_value(column: str) -> Column:
        return when(col("is_link"), col(column))

    return (
        period_pairs.withColumn("is_link", col("period_then") == prev_period)
        .groupBy("series_id", "period")
        .agg(
            sum_or_zero(matched_value("bodies")).alias("matched"),
            (F.sum(matched_value("now")) / F.sum(matched_value("then"))).alias(
                "link_ratio"
            ),
        )
        .select(
            "series_id",
            *year_and_quarter(),
            "matched",
            "link_ratio",
            (cumulative_ratio * 100).alias("index_value"),
        )
    )
