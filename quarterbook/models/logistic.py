"""Logistic regression on a few named features, scored with a native column expression."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from quarterbook.workspace import materialize

INTERCEPT = "intercept"
PENALTY = 1e-3

# Examples that match to this many decimal places are aggregated into one weighted example.
FEATURE_DECIMALS = 2

# Weights are rounded to this many decimal places to mask nondeterministic summation order.
WEIGHT_DECIMALS = 5


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> dict[str, float]:
    """Fit a model for the boolean `label_col` and return its feature weights and intercept."""
    weighted_examples = materialize(
        examples.groupBy(
            col(label_col).cast("double").alias("label"),
            *(F.round(name, FEATURE_DECIMALS).alias(name) for name in feature_cols),
        ).agg(count("*").alias("examples"))
    )
    label_counts = dict(weighted_examples.groupBy("label").sum("examples").take(2))
    if len(label_counts) < 2:
        return {
            INTERCEPT: math.log(
                (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
            )
        }
    training_data = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted_examples)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="examples", regParam=PENALTY
    )
    model = estimator.fit(training_data)
    weights = zip([INTERCEPT, *feature_cols], [model.intercept, *model.coefficients])
    return {name: round(float(weight), WEIGHT_DECIMALS) for name, weight in weights}


def logistic(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1 / (1 + exp(-log_odds))


def probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted probability from applying `weights` to a row's feature columns."""
    terms = (col(name) * weights[name] for name in sorted(weights) if name != INTERCEPT)
    return logistic(sum(terms, lit(weights[INTERCEPT])))
