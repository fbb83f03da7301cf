"""Model that predicts which originally published headcounts will be revised when restated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, greatest, lit, log, log2

from quarterbook.functions.periods import quarter_of, year_and_quarter
from quarterbook.models.logistic import fit_logistic, probability
from quarterbook.operators.histories import history_window
from quarterbook.operators.vintages import BODY_COLUMNS, headcount_pairs
from quarterbook.workspace import materialize_as_table

# Pseudocounts of revised and unrevised quarters, used to smooth each body's revision odds.
PRIOR_REVISED = 0.5
PRIOR_UNREVISED = 1.5


def predict_revisions(ledger_df: DataFrame, from_year: int) -> DataFrame:
    """Return the revision `probability` and actual outcome per headcount pair from `from_year` on.

    The model is trained on earlier years. Its features are the body's revision history in
    preceding quarters, its originally published headcount, and the quarter of the year.
    """
    preceding_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    is_revised = col("revised")
    odds = (count_if(is_revised).over(preceding_window) + PRIOR_REVISED) / (
        count_if(~is_revised).over(preceding_window) + PRIOR_UNREVISED
    )
    # Published figures are rounded to multiples of five, so small bodies rarely show a revision.
    log_size = floor(log2(greatest("original_headcount", lit(1)))) / 10
    features = {
        "record": F.round(log(odds), 1),
        "size": log_size,
        "size_squared": log_size * log_size,
        **{f"is_q{q}": (quarter_of("period") == q).cast("double") for q in (1, 2, 3)},
    }
    pairs_df = materialize_as_table(
        headcount_pairs(ledger_df)
        .withColumn("revised", col("original_headcount") != col("restated_headcount"))
        .withColumns(features)
        .select(*BODY_COLUMNS, *year_and_quarter(), "revised", *features)
    )
    weights = fit_logistic(
        pairs_df.filter(col("year") < from_year), list(features), "revised"
    )
    test_df = pairs_df.filter(col("year") >= from_year)
    return test_df.withColumn("probability", probability(weights)).drop(*features)
