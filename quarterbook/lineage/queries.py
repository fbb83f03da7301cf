"""Succession queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.lineage import inference, successions
from quarterbook.sources.inputs import read_table, read_tables

REGISTER_TABLES = ("organisation_links", "organisations")


def succession_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's direct and indirect successors, with the minimum hop count."""
    return successions.succession_closure(
        read_table(spark, data_dir, "organisation_links")
    )


def successor_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisations whose stored latest successor is missing or contradicts the links."""
    tables = read_tables(spark, data_dir, *REGISTER_TABLES, "latest_successors")
    return successions.successor_lookup_audit(*tables)


def lineage_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group organisations into families connected by renames, mergers and splits."""
    return successions.lineage_families(*read_tables(spark, data_dir, *REGISTER_TABLES))


def lineage_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated staffing history of each lineage family."""
    return successions.lineage_staffing(
        *read_tables(spark, data_dir, "staff_ledger", *REGISTER_TABLES)
    )


def apportion_to_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion historical FTE to each organisation's final successors."""
    tables = read_tables(spark, data_dir, "staff_ledger", *REGISTER_TABLES)
    return successions.apportion_to_successors(*tables)


def infer_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer renames, mergers and splits missing from the register, with the match evidence."""
    table_names = (
        "staff_ledger",
        "organisations",
        "group_spells",
        "organisation_links",
    )
    return inference.infer_successions(*read_tables(spark, data_dir, *table_names))
