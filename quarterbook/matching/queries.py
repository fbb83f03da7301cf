"""Name matching queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.matching import names
from quarterbook.sources.inputs import read_table, read_tables


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three similar registered names per unknown ledger name, as replacement rules."""
    return names.suggest_matches(
        *read_tables(spark, data_dir, "staff_ledger", "organisations")
    )


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each organisation's name variants, using the most frequent as its standard name."""
    return names.cluster_name_variants(read_table(spark, data_dir, "staff_ledger"))


def approx_similar_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register entries with near-identical names: likely duplicates or unrecorded renames."""
    return names.similar_organisations(read_table(spark, data_dir, "organisations"))
