"""Name match model, trained on manual reviews of proposed organisation matches."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    size,
)

from quarterbook.functions.text import jaccard, plain_form, trigrams, words
from quarterbook.models.logistic import fit_logistic, probability
from quarterbook.sources.store import Transaction
from quarterbook.sources.tables import NAME_MATCH_MODEL


def _similarity_features() -> dict[str, Column]:
    max_length = greatest(length("reported"), length("registered"), lit(1))
    num_missing = size(array_except("registered_trigrams", "reported_trigrams"))
    return {
        "edit_similarity": 1 - levenshtein("reported", "registered") / max_length,
        "trigram_similarity": jaccard("reported_trigrams", "registered_trigrams"),
        "word_similarity": jaccard(words("reported"), words("registered")),
        "registered_part_missing": num_missing
        / greatest(size("registered_trigrams"), lit(1)),
    }


def build_proposal_features(
    reviews_df: DataFrame, organisations_df: DataFrame
) -> DataFrame:
    """Join reviews to named organisations and add name similarity features."""
    registered_df = organisations_df.filter(isnotnull("name")).select(
        col("id").alias("organisation_id"), plain_form("name").alias("registered")
    )
    return (
        reviews_df.join(registered_df, "organisation_id")
        .withColumn("reported", plain_form("reported_name"))
        .withColumns(
            {f"{name}_trigrams": trigrams(name) for name in ("reported", "registered")}
        )
        .withColumns(_similarity_features())
    )


def load_or_train_model(
    transaction: Transaction, proposals_df: DataFrame, relearn: bool = False
) -> dict[str, float]:
    """Load the stored weights, or train and save new ones if none exist or `relearn` is set."""
    if transaction.has(NAME_MATCH_MODEL) and not relearn:
        return dict(
            transaction.read(NAME_MATCH_MODEL).take(len(_similarity_features()) + 1)
        )
    weights = fit_logistic(
        proposals_df.filter(isnotnull("is_match")),
        list(_similarity_features()),
        "is_match",
    )
    model = pa.table({"feature": list(weights), "weight": list(weights.values())})
    transaction.replace(
        NAME_MATCH_MODEL, proposals_df.sparkSession.createDataFrame(model)
    )
    return weights


def score_proposals(proposals_df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return each proposal's match probability as `score`, based only on name similarity."""
    return proposals_df.select(
        "review_id", "is_match", probability(weights).alias("score")
    )
