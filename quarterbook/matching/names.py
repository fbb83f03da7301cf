"""Fuzzy matching of names within a series.

Names are normalised and deduplicated before comparison, so each normalised name is compared only
once, however many spellings, ledger rows or register entries share it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    least,
    row_number,
    struct,
)

from quarterbook.functions.text import plain_form
from quarterbook.operators.graph import connected_components
from quarterbook.operators.grouping import salted_join, skew_splittable_join
from quarterbook.operators.similarity import edit_distance_join, trigram_self_join
from quarterbook.workspace import materialize


def _with_normalised_name(names: DataFrame, column: str) -> DataFrame:
    """Add the `scope` and normalised `text` columns used by the similarity joins."""
    return names.withColumns({"scope": col("series_id"), "text": plain_form(column)})


def _distinct_normalised_names(names: DataFrame) -> DataFrame:
    return names.select("scope", "text").distinct()


def suggest_matches(
    ledger: DataFrame,
    organisations: DataFrame,
    max_distance: int = 4,
    max_suggestions: int = 3,
) -> DataFrame:
    """Suggest the closest registered names for each unmatched ledger name not in the register."""
    name_keys = ["series_id", "organisation_name"]
    registered = organisations.select("series_id", "name").dropna().distinct()
    unmatched = ledger.filter(isnull("organisation_id")).select(*name_keys).distinct()
    unregistered = materialize(
        _with_normalised_name(
            unmatched.join(registered.toDF(*name_keys), name_keys, "left_anti"),
            name_keys[1],
        )
    )
    # Spellings of a normalised name tie on distance, so only the first `max_suggestions` can qualify.
    spelling_rank = row_number().over(
        Window.partitionBy("scope", "text").orderBy("name")
    )
    candidates = materialize(
        _with_normalised_name(registered, "name")
        .select(
            "scope",
            "text",
            col("name").alias("suggested_name"),
            spelling_rank.alias("spelling"),
        )
        .filter(col("spelling") <= max_suggestions)
    )
    distance_window = Window.partitionBy("scope", "text").orderBy(
        "distance", "suggested_name"
    )
    top_matches = (
        edit_distance_join(
            _distinct_normalised_names(unregistered),
            _distinct_normalised_names(candidates),
            max_distance,
        )
        .join(candidates.withColumnRenamed("text", "match"), ["scope", "match"])
        .withColumn("choice", row_number().over(distance_window))
        .filter(col("choice") <= max_suggestions)
    )
    suggestions = skew_splittable_join(unregistered, top_matches, ["scope", "text"])
    return suggestions.select(*name_keys, "choice", "suggested_name", "distance")


def cluster_name_variants(ledger: DataFrame, max_distance: int = 2) -> DataFrame:
    """Cluster ledger names transitively by edit distance; map each to the most frequent variant."""
    name_counts = ledger.groupBy("series_id", "organisation_name").agg(
        count("*").alias("n_rows")
    )
    names = materialize(_with_normalised_name(name_counts, "organisation_name"))

    def make_node_id(column: str) -> Column:
        return concat_ws(":", "scope", column)

    distinct_names = _distinct_normalised_names(names)
    similar_pairs = edit_distance_join(
        distinct_names, distinct_names, max_distance
    ).filter("text < match")
    components = connected_components(
        similar_pairs.select(
            make_node_id("text").alias("source"), make_node_id("match").alias("target")
        )
    )
    members = materialize(
        names.withColumn("node", make_node_id("text"))
        .join(components, "node", "left")
        .select(*name_counts.columns, coalesce("component", "node").alias("cluster"))
    )
    most_frequent_name = F.min(struct(-col("n_rows"), "organisation_name"))[
        "organisation_name"
    ]
    clusters = members.groupBy("cluster").agg(
        most_frequent_name.alias("standard_name"), count("*").alias("cluster_size")
    )
    return skew_splittable_join(members, clusters, ["cluster"]).drop("cluster")


def similar_organisations(
    organisations: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return pairs of register entries whose names have trigram similarity of at least `threshold`."""
    entries = _with_normalised_name(organisations, "name").select("scope", "text", "id")
    name_counts = entries.groupBy("scope", "text").agg(count("*").alias("key_rows"))
    distinct_names = materialize(name_counts).filter("length(text) >= 3")
    exact_matches = distinct_names.filter("key_rows > 1").selectExpr(
        "scope", "text", "text AS match", "1.0D AS similarity"
    )
    similar_pairs = trigram_self_join(
        distinct_names.drop("key_rows"), threshold
    ).unionByName(exact_matches)
    join_keys = ["scope", "match"]
    key_counts = distinct_names.withColumnRenamed("text", "match")
    right_entries = entries.toDF(*join_keys, "other_id").join(key_counts, join_keys)
    left_entries = similar_pairs.join(key_counts, join_keys).join(
        entries, ["scope", "text"]
    )
    return (
        salted_join(left_entries, right_entries, join_keys, "other_id")
        .filter("text != match OR id < other_id")
        .select(
            col("scope").alias("series_id"),
            least("id", "other_id").alias("first_id"),
            greatest("id", "other_id").alias("second_id"),
            "similarity",
        )
    )
