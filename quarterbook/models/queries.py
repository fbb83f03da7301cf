"""Queries that run each model on an input directory and return predictions with test labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, right

from quarterbook.models import fte, name_matches, revisions, trajectories, types
from quarterbook.sources.inputs import read_table, read_tables
from quarterbook.sources.ledger import create_empty_store


def learn_name_matches(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Train and save a model on labelled proposals before `learn_before`, then score the rest."""
    tables = read_tables(spark, data_dir, "name_reviews", "organisations")
    proposals_df = name_matches.build_proposal_features(*tables)
    is_training = isnotnull("is_match") & (col("raised_at").cast("date") < learn_before)
    with create_empty_store(spark).transaction() as transaction:
        weights = name_matches.load_or_train_model(
            transaction, proposals_df.filter(is_training)
        )
    return name_matches.score_proposals(proposals_df.filter(~is_training), weights)


def forecast_fte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's forecast and actual FTE for the latest loaded quarter."""
    return fte.forecast_fte(read_table(spark, data_dir, "staff_ledger"))


def impute_missing_fte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute FTE for suppressed rows and for a holdout set of ids ending in 0."""
    return fte.impute_fte(
        read_table(spark, data_dir, "staff_ledger"), col("id").endswith("0")
    )


def predict_revisions(
    spark: SparkSession, data_dir: str, from_year: int = 2022
) -> DataFrame:
    """Predict headcount revision probabilities from `from_year` on, training on earlier years."""
    return revisions.predict_revisions(
        read_table(spark, data_dir, "staff_ledger"), from_year
    )


def classify_organisation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types for unlabelled organisations and a holdout set of ids ending in 0 to 3."""
    is_holdout = right("id", lit(1)).isin(*"0123")
    return types.classify_types(
        read_table(spark, data_dir, "organisations"), is_holdout
    )


def cluster_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bodies into four clusters by growth and volatility."""
    return trajectories.cluster_trajectories(
        read_table(spark, data_dir, "staff_ledger")
    )
