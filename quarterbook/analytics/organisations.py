"""Staffing time series per organisation. Comparisons use calendar offsets, not row offsets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    exp,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    log,
    max_by,
    posexplode,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from quarterbook.functions.labels import first_matching_label
from quarterbook.functions.periods import quarter_of, year_and_quarter
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.histories import (
    history_window,
    neighbour,
    full_history_window,
)
from quarterbook.operators.vintages import (
    BODY_KEYS,
    BODY_COLUMNS,
    select_preferred_figures,
    filter_resolved_rows,
    filter_positive_fte,
)


def organisation_growth(ledger: DataFrame) -> DataFrame:
    """Return FTE with its quarterly and yearly change and rolling mean over four full quarters."""
    fte = col("fte").cast("long")
    prev_year_fte = col("year_before")
    window_4q = history_window().rangeBetween(-3, 0)
    annual_mean = when(
        count("fte").over(window_4q) == 4, F.sum("fte").over(window_4q) / 4
    )
    return (
        select_preferred_figures(ledger, "fte")
        .withColumn("year_before", neighbour("fte", -4))
        .select(
            *BODY_COLUMNS,
            *year_and_quarter(),
            "fte",
            (fte - neighbour("fte", -1)).alias("quarter_change"),
            (fte - prev_year_fte).alias("year_change"),
            when(prev_year_fte > 0, (fte - prev_year_fte) / prev_year_fte).alias(
                "year_rate"
            ),
            annual_mean.alias("annual_mean"),
        )
    )


def largest_movers(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the largest year-over-year FTE increases and decreases per quarter, across all series.

    Spark keeps only the `top_n` rows per group within each task before shuffling for the ranking.
    """
    change = col("fte_change")
    ranking = Window.partitionBy("period", "direction").orderBy(
        F.abs(change).desc(), *BODY_KEYS
    )
    return (
        select_preferred_figures(ledger, "fte")
        .withColumn("fte_change", col("fte").cast("long") - neighbour("fte", -4))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "rise").otherwise("fall"))
        .withColumn("place", row_number().over(ranking))
        .filter(col("place") <= top_n)
        .select(
            *year_and_quarter(),
            "direction",
            "place",
            *BODY_COLUMNS,
            "organisation_name",
            "fte",
            "fte_change",
        )
    )


def staffing_spikes(ledger: DataFrame, factor: int = 3) -> DataFrame:
    """Find likely entry errors: headcounts `factor` times above or below both adjacent quarters."""
    columns = ["headcount_before", "headcount", "headcount_after"]
    previous, current, following = (col(name).cast("long") for name in columns)
    direction = first_matching_label(
        {
            "up": current >= greatest(previous, following) * factor,
            "down": current * factor <= least(previous, following),
        }
    )
    return (
        select_preferred_figures(ledger, "headcount")
        .filter("headcount > 0")
        .withColumns(
            {
                "headcount_before": neighbour("headcount", -1),
                "headcount_after": neighbour("headcount", 1),
            }
        )
        .select(
            "id",
            *BODY_COLUMNS,
            *year_and_quarter(),
            *columns,
            direction.alias("direction"),
        )
        .dropna(subset=[*columns, "direction"])
    )


def fill_panel_gaps(ledger: DataFrame) -> DataFrame:
    """Forward-fill and interpolate quarters between each organisation's first and last FTE."""
    next_period, next_fte = (
        lead(name).over(history_window()) for name in ("period", "fte")
    )
    observations = select_preferred_figures(ledger, "fte").filter(isnotnull("fte"))
    spans = observations.withColumns(
        {
            "span": coalesce(next_period - col("period"), lit(1)),
            "next_fte": coalesce(next_fte, "fte").cast("double"),
        }
    )
    fte, age = col("fte"), col("age")
    return spans.withColumn("age", explode(sequence(lit(0), col("span") - 1))).select(
        *BODY_COLUMNS,
        *year_and_quarter(col("period") + age),
        (age == 0).alias("observed"),
        fte.alias("carried_fte"),
        "age",
        (fte + (col("next_fte") - fte) * age / col("span")).alias("interpolated_fte"),
    )


def peak_and_trough(ledger: DataFrame) -> DataFrame:
    """Return each organisation's peak FTE, maximum drawdown and longest streak of declines."""
    fte, period = col("fte"), col("period")
    decline_start = F.max(when(col("fell"), None).otherwise(period)).over(
        history_window()
    )
    drawdowns = (
        select_preferred_figures(ledger, "fte")
        .filter(fte.isNotNull())
        .withColumns(
            {
                "fall": F.max(fte).over(history_window()).cast("long") - fte,
                "fell": fte < neighbour("fte", -1),
            }
        )
        .withColumn("decline", period - decline_start)
    )

    def earliest_period_of_max(column: str) -> Column:
        return max_by(period, struct(column, -period))

    return drawdowns.groupBy(*BODY_COLUMNS).agg(
        F.max(fte).alias("peak_fte"),
        earliest_period_of_max("fte").alias("peak_period"),
        max_by(fte, period).alias("latest_fte"),
        F.max("fall").alias("deepest_fall"),
        when(F.max("fall") > 0, earliest_period_of_max("fall")).alias("trough_period"),
        F.max("decline").alias("longest_decline"),
    )


def seasonally_adjust_fte(ledger: DataFrame) -> DataFrame:
    """Decompose FTE into `trend` and `seasonal_factor` by ratio to a centred moving average.

    An organisation's four factors average 1, and are null unless Q1 to Q4 each have a trend value.
    """
    window_5q = history_window().rangeBetween(-2, 2)
    window_3q = history_window().rangeBetween(-1, 1)
    # Adding the two window sums weights the five quarters 1, 2, 2, 2, 1.
    moving_average = (F.sum("fte").over(window_5q) + F.sum("fte").over(window_3q)) / 8
    quarter = quarter_of("period")
    ratio = col("fte") / col("trend")
    q1, q2, q3, q4 = (
        avg(when(quarter == q, ratio)).over(full_history_window()) for q in range(1, 5)
    )
    factor = element_at(array(q1, q2, q3, q4), quarter) / ((q1 + q2 + q3 + q4) / 4)
    return (
        filter_positive_fte(ledger)
        .withColumn("trend", when(count("fte").over(window_5q) == 5, moving_average))
        .select(
            *BODY_COLUMNS,
            *year_and_quarter(),
            "fte",
            "trend",
            factor.alias("seasonal_factor"),
        )
        .withColumn("adjusted_fte", col("fte") / col("seasonal_factor"))
    )


def staffing_trends(ledger: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Fit a log-linear trend to each organisation's FTE and project it one year ahead."""
    log_fte = log("fte")
    slope = regr_slope(log_fte, "period")
    projected_log_fte = avg(log_fte) + slope * (F.max("period") + 4 - avg("period"))
    return (
        filter_positive_fte(ledger)
        .groupBy(*BODY_COLUMNS)
        .agg(
            count("*").alias("quarters"),
            F.max("period").alias("last_period"),
            exp(slope * 4).alias("annual_factor"),
            exp(projected_log_fte).alias("projected_fte"),
        )
        .filter(col("quarters") >= min_quarters)
    )


def reporting_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between each organisation's reported headcounts.

    `series_quarters` counts gap quarters reported by the rest of the series; 0 means a missed load.
    """
    reported = filter_resolved_rows(ledger).filter(isnotnull("headcount"))
    # Both collected sets are bounded by the number of calendar quarters.
    calendars = reported.groupBy("series_id").agg(
        collect_set("period").alias("series_periods")
    )
    histories = reported.groupBy(*BODY_KEYS).agg(
        sort_array(collect_set("period")).alias("periods")
    )
    indexed_periods = histories.select(
        *BODY_KEYS, "periods", posexplode("periods").alias("at", "period")
    )
    gaps = indexed_periods.selectExpr(
        *BODY_KEYS, "period + 1 AS from_period", "get(periods, at + 1) - 1 AS to_period"
    ).filter("from_period <= to_period")
    start = col("from_period")
    end = col("to_period")
    reported_by_others = F.filter(
        "series_periods", lambda period: period.between(start, end)
    )
    return skew_splittable_join(gaps, calendars, ["series_id"]).select(
        *BODY_COLUMNS,
        start,
        end,
        (end - start + 1).alias("quarters"),
        size(reported_by_others).alias("series_quarters"),
    )
