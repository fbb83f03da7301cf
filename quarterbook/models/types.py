"""Naive Bayes classifier that predicts an organisation's type from the tokens in its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    log,
    log1p,
    when,
)

from quarterbook.functions.text import plain_form, words
from quarterbook.operators.grouping import first_per_group, skew_splittable_join
from quarterbook.workspace import materialize

# Pseudocount added to each token, split across types in proportion to the class priors.
SMOOTHING = 10

# Sentinel token appended to every name, so its counts are the class sizes.
PRIOR_TOKEN = ""


def _explode_tokens() -> Column:
    return explode(array_append(words(plain_form("name")), PRIOR_TOKEN)).alias("word")


def train_naive_bayes(train_df: DataFrame) -> DataFrame:
    """Train a naive Bayes model and return the log `evidence` for each `word` and `type`."""
    counts_df = materialize(
        train_df.select("type", _explode_tokens())
        .groupBy("word", "type")
        .agg(count("*").alias("names"))
    )
    class_sizes_df = counts_df.filter(col("word") == PRIOR_TOKEN).selectExpr(
        "type", "names AS type_size"
    )
    prior = col("type_size") / class_sizes_df.agg(F.sum("type_size")).scalar()
    lift = log1p(col("names") / (prior * SMOOTHING))
    evidence = when(col("word") == PRIOR_TOKEN, log(prior)).otherwise(lift)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    decimal_evidence = evidence.cast("decimal(8, 5)").alias("evidence")
    return counts_df.join(class_sizes_df, "type").select(
        "word", "type", decimal_evidence
    )


def classify_types(
    organisations_df: DataFrame, is_holdout: Column | None = None
) -> DataFrame:
    """Return a `predicted_type` for each named organisation that is unlabelled or held out."""
    is_target = isnull("type") if is_holdout is None else isnull("type") | is_holdout
    named_df = organisations_df.filter(isnotnull("name"))
    targets_df = named_df.filter(is_target)
    tokens_df = targets_df.select("name").distinct().select("name", _explode_tokens())
    scores_df = (
        skew_splittable_join(
            tokens_df, train_naive_bayes(named_df.filter(~is_target)), ["word"]
        )
        .groupBy("name", col("type").alias("predicted_type"))
        .agg((-F.sum("evidence")).alias("doubt"))
    )
    predictions_df = first_per_group(scores_df, ["name"], ["doubt", "predicted_type"])
    return skew_splittable_join(
        targets_df, predictions_df, ["name"], "left"
    ).selectExpr(
        "id AS organisation_id", "name", "type AS actual_type", "predicted_type"
    )
