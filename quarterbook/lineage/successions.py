"""Derive lineage by traversing the register's succession links to any depth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnull, lit, when

from quarterbook.analytics.groups import staff_total_aggregates
from quarterbook.conventions import INDETERMINATE, NON_CIVIL_SERVICE
from quarterbook.functions.periods import interval_bounds, year_and_quarter
from quarterbook.operators import graph
from quarterbook.operators.grouping import skew_splittable_join
from quarterbook.operators.vintages import select_preferred_figures, filter_positive_fte
from quarterbook.workspace import materialize


def succession_edges(links: DataFrame) -> DataFrame:
    """Return distinct `(source, target)` edges, excluding closures and self-loops."""
    edges = links.selectExpr("predecessor_id AS source", "successor_id AS target")
    return edges.filter("source != target").distinct()


def _registered_edges(links: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return edges between registered organisations, with `source_end` and `target_end` periods."""
    end_periods = organisations.select("id", *interval_bounds()).select(
        "id", "end_period"
    )
    return (
        succession_edges(links)
        .join(end_periods.toDF("source", "source_end"), "source")
        .join(end_periods.toDF("target", "target_end"), "target")
    )


def succession_closure(links: DataFrame) -> DataFrame:
    """Return the transitive closure of the links. A node on a cycle is its own successor."""
    edges = succession_edges(links)
    non_terminal_nodes = edges.selectExpr(
        "source AS target", "true AS succeeded"
    ).distinct()
    return skew_splittable_join(
        graph.shortest_paths(edges), non_terminal_nodes, ["target"], "left"
    ).selectExpr(
        "source AS ancestor_id",
        "target AS descendant_id",
        "hops",
        "succeeded IS NULL AS is_final",
    )


def expected_successors(links: DataFrame, organisations: DataFrame) -> DataFrame:
    """Resolve each organisation's latest successor from the links, as `expected_name`.

    Traversal continues while there is exactly one outgoing edge and stops at `last_determinate_id`.
    After a split, or on a cycle, the successor is indeterminate.
    """
    out_edges = materialize(
        _registered_edges(links, organisations)
        .groupBy("source")
        .agg((count("*") > 1).alias("splits"), F.min("target").alias("target"))
    )
    terminal_nodes = graph.find_terminal_nodes(
        out_edges.filter("NOT splits").drop("splits")
    )
    terminal_names = organisations.join(
        out_edges, col("id") == col("source"), "left"
    ).select(
        col("id").alias("last_determinate_id"),
        when(col("splits"), INDETERMINATE).otherwise(col("name")).alias("stop_name"),
    )
    terminal_id = when(isnull("source"), col("id")).otherwise(col("target"))
    expected_name = when(isnull("last_determinate_id"), INDETERMINATE).otherwise(
        col("stop_name")
    )
    resolved = organisations.join(
        terminal_nodes, col("id") == col("source"), "left"
    ).select(
        col("id").alias("organisation_id"), terminal_id.alias("last_determinate_id")
    )
    return skew_splittable_join(
        resolved, terminal_names, ["last_determinate_id"], "left"
    ).select(
        "organisation_id", expected_name.alias("expected_name"), "last_determinate_id"
    )


def successor_lookup_audit(
    links: DataFrame, organisations: DataFrame, latest_successors: DataFrame
) -> DataFrame:
    """Validate the successor lookup against the links and return "stale" or "missing" entries.

    The links cannot show that an organisation left the civil service, so such entries are accepted.
    """
    stored = latest_successors.selectExpr(
        "organisation_id",
        "latest_organisation_name AS stored_name",
        "'stale' AS problem",
    ).distinct()
    stored_name = col("stored_name")
    is_valid = stored_name.eqNullSafe(col("expected_name")) | stored_name.eqNullSafe(
        NON_CIVIL_SERVICE
    )
    return (
        expected_successors(links, organisations)
        .join(stored, "organisation_id", "left")
        .filter(isnull("problem") | ~is_valid)
        .fillna({"problem": "missing"})
        .select(
            "organisation_id",
            "problem",
            "stored_name",
            "expected_name",
            "last_determinate_id",
        )
    )


def lineage_families(links: DataFrame, organisations: DataFrame) -> DataFrame:
    """Assign each registered organisation to a family: its connected component in the link graph.

    Paths are undirected and may pass through unregistered ids. `family_id` is the lowest member id.
    """
    components = graph.connected_components(succession_edges(links))
    members = materialize(
        organisations.join(components, col("id") == col("node"), "left").selectExpr(
            "id AS organisation_id", "series_id", "coalesce(component, id) AS component"
        )
    )
    families = members.groupBy("component").agg(
        F.min("organisation_id").alias("family_id"), count("*").alias("family_size")
    )
    return skew_splittable_join(members, families, ["component"]).drop("component")


def lineage_staffing(
    ledger: DataFrame, links: DataFrame, organisations: DataFrame
) -> DataFrame:
    """Aggregate staff by family and quarter, giving continuous histories across reorganisations."""
    families = lineage_families(links, organisations).select(
        "organisation_id", "family_id"
    )
    family_id = coalesce("family_id", "organisation_id").alias("family_id")
    family_window = Window.partitionBy("series_id", "family_id").orderBy("period")
    return (
        select_preferred_figures(ledger, "headcount", "fte")
        .join(families, "organisation_id", "left")
        .groupBy("series_id", family_id, "period")
        .agg(*staff_total_aggregates())
        .select(
            "series_id",
            "family_id",
            *year_and_quarter(),
            "members",
            "headcount",
            "fte",
            (col("fte") - first("fte").over(family_window.rangeBetween(-1, -1))).alias(
                "fte_change"
            ),
        )
    )


def apportion_to_successors(
    ledger: DataFrame, links: DataFrame, organisations: DataFrame
) -> DataFrame:
    """Apportion historical FTE to final successors, in equal shares at each split.

    Only links whose successor ends later than its predecessor are used, which rules out cycles.
    Shares are computed from the register alone and then applied to the ledger in a single join.
    """
    forward_edges = _registered_edges(links, organisations).filter(
        "source_end < target_end"
    )
    shares = graph.compute_terminal_shares(forward_edges.select("source", "target"))
    return (
        filter_positive_fte(ledger)
        .join(shares, col("organisation_id") == col("source"), "left")
        .groupBy(
            "series_id",
            coalesce("target", "organisation_id").alias("organisation_id"),
            *year_and_quarter(),
        )
        .agg(F.sum(col("fte") * coalesce("share", lit(1.0))).alias("fte"))
    )
