"""Audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.audits import ledger, register
from quarterbook.operators.vintages import count_period_rows
from quarterbook.sources.inputs import read_table, read_tables


def ledger_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all, restated and unresolved rows per series and quarter."""
    return count_period_rows(read_table(spark, data_dir, "staff_ledger"))


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger names without an organisation id, with reasons, to guide register fixes."""
    return ledger.unresolved_names(
        *read_tables(spark, data_dir, "staff_ledger", "organisations")
    )


def preferred_vintage_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preferred rows with unmatched names kept separate, showing which the report omits."""
    return ledger.preferred_vintage_by_name(read_table(spark, data_dir, "staff_ledger"))


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows with an invalid period, vintage, figure, key or organisation."""
    tables = read_tables(
        spark, data_dir, "staff_ledger", "organisations", "group_spells"
    )
    return ledger.find_integrity_problems(*tables)


def total_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published total with the sum of the organisations in the same load."""
    return ledger.total_row_check(read_table(spark, data_dir, "staff_ledger"))


def register_name_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organisations that share a name at the same time, making it too ambiguous to match."""
    return register.name_overlaps(read_table(spark, data_dir, "organisations"))


def group_spell_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an organisation belongs to no group or to multiple groups."""
    return register.find_spell_defects(
        *read_tables(spark, data_dir, "organisations", "group_spells")
    )


def merge_group_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the membership history with duplicate, overlapping and adjacent spells merged."""
    return register.merge_group_spells(read_table(spark, data_dir, "group_spells"))
