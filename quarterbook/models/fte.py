"""Imputation of suppressed FTE figures and forecasting of unpublished ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    median,
    when,
)

from quarterbook.functions.periods import year_and_quarter
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.histories import neighbour, full_history_window
from quarterbook.operators.vintages import BODY_COLUMNS, filter_positive_fte
from quarterbook.workspace import materialize

# FTE-to-headcount ratios are quantised to thousandths to bound the median's aggregation state.
RATIO_STEPS = 1000


def forecast_fte(ledger: DataFrame) -> DataFrame:
    """Forecast each series' latest quarter from earlier ones and return it with `actual_fte`.

    An organisation's FTE is projected at its median quarterly growth rate, blended with its median
    rate for the same quarter in earlier years. The seasonal weight grows with the number of such
    years. Medians make the forecast robust to data entry errors and mergers.
    """
    history = filter_positive_fte(ledger).withColumns(
        {
            "previous_fte": neighbour("fte", -1),
            "last_period": F.max("period").over(full_history_window()),
        }
    )
    quarters_ago = col("last_period") - col("period")
    log_growth = when(quarters_ago > 0, log(col("fte") / col("previous_fte")))
    seasonal_growth = when(quarters_ago % 4 == 0, log_growth)
    org_stats = materialize(
        history.groupBy(*BODY_COLUMNS, "last_period").agg(
            F.max(when(quarters_ago == 0, col("previous_fte"))).alias("previous_fte"),
            F.max(when(quarters_ago == 0, col("fte"))).alias("actual_fte"),
            median(log_growth).alias("drift"),
            count(log_growth).alias("rates"),
            median(seasonal_growth).alias("seasonal"),
            count(seasonal_growth).alias("seasons"),
        )
    )
    drift = coalesce(col("drift") * col("rates") / (col("rates") + 1), lit(0))
    seasonal_weight = col("seasons") / (col("seasons") + 1)
    expected_growth = drift + coalesce(
        (col("seasonal") - drift) * seasonal_weight, lit(0)
    )
    latest_periods = org_stats.groupBy("series_id").agg(
        F.max("last_period").alias("last_period")
    )
    return (
        org_stats.filter(isnotnull("previous_fte"))
        .join(latest_periods, ["series_id", "last_period"])
        .select(
            *BODY_COLUMNS,
            *year_and_quarter("last_period"),
            "previous_fte",
            "actual_fte",
            (col("previous_fte") * exp(expected_growth)).alias("forecast_fte"),
        )
    )


def impute_fte(ledger: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Compute `estimated_fte` for rows with positive headcount that lack an FTE or are `held_out`.

    The headcount is multiplied by the median FTE-to-headcount ratio of the organisation's other
    rows, falling back to the series median and then to the median for the whole ledger.
    """
    is_target = isnull("fte") if held_out is None else isnull("fte") | held_out
    staffed_rows = ledger.filter("headcount > 0").withColumn(
        "body", coalesce("organisation_id", "organisation_name")
    )
    org_keys = ["body", "series_id"]
    ratio = F.round(col("fte") / col("headcount") * RATIO_STEPS)
    org_ratios = materialize(
        staffed_rows.filter(~is_target & col("fte").between(0, col("headcount")))
        .groupBy(*org_keys)
        .agg(median(ratio).alias("body_ratio"))
    )
    series_ratios = org_ratios.groupBy("series_id").agg(
        median("body_ratio").alias("series_ratio")
    )
    global_ratio = org_ratios.agg(median("body_ratio")).scalar()
    best_ratio = (
        coalesce("body_ratio", "series_ratio", global_ratio, lit(RATIO_STEPS))
        / RATIO_STEPS
    )
    targets = staffed_rows.filter(is_target).join(org_ratios, org_keys, "left")
    estimate = (col("headcount") * best_ratio).alias("estimated_fte")
    return skew_splittable_join(targets, series_ratios, ["series_id"], "left").select(
        "id", "series_id", "headcount", "fte", estimate
    )
