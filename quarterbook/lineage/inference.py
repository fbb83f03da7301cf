"""Infer succession links that are missing from the register.

When an organisation closes, its staff appear elsewhere in the next quarter: in one new organisation
(a rename), in several (a split), or in an existing one or pooled with others in a new one (a
merger). Departures and arrivals with no recorded link are scored on their matching features.
Blocking keys are derived from the same weights, so blocking limits the candidate pairs without
dropping any that could reach the confidence threshold.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from quarterbook.analytics.groups import assign_groups
from quarterbook.functions.labels import first_matching_label
from quarterbook.functions.periods import period_ordinal, year_and_quarter
from quarterbook.functions.text import jaccard, plain_form, words
from quarterbook.lineage.successions import succession_edges
from quarterbook.models.logistic import logistic
from quarterbook.operators.grouping import first_per_group, salted_join, with_key_counts
from quarterbook.operators.histories import history_window, neighbour
from quarterbook.operators.vintages import BODY_KEYS, select_preferred_figures
from quarterbook.workspace import materialize

# A sustained headcount increase by this factor is treated as a staff intake, not organic growth.
INTAKE_FACTOR = 1.1

# A split is assumed to be missing a successor if the predecessor's headcount exceeds the total of
# its known successors by this factor.
RESIDUAL_STAFF_FACTOR = 1.2

# Two headcounts within this factor of each other are considered a match.
STAFF_MATCH_FACTOR = 1.3

# Keys for a staff transfer: `handover` is the first quarter in the receiving organisation.
HANDOVER_KEY = ("series_id", "handover")
ARRIVAL_KEY = ("successor_id", "handover")


class Weights(NamedTuple):
    """Log-odds weights for a link: prior, `(match, mismatch)` per trait, and name similarity."""

    prior: float
    traits: dict[str, tuple[float, float]]
    name: float


# Weights for a rename or split into a new organisation, a merger into an existing one, and a merger
# of several predecessors whose headcounts sum to the arrival's.
NEW_BODY_WEIGHTS = Weights(
    -2.0, {"staff": (2.0, 0.0), "group": (1.5, -1.0), "type": (1.5, -1.5)}, 3.0
)
INTAKE_WEIGHTS = Weights(-1.5, {"staff": (3.0, -2.0), "group": (1.0, 0.0)}, 0.0)
POOLED_WEIGHTS = Weights(-1.5, {"group": (1.5, -1.0), "type": (0.5, 0.0)}, 3.0)


def _summarise_organisations(ledger: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return each organisation's lifetime, first and last headcount, and staff `intakes`."""
    headcount = col("headcount")
    prev_headcount = col("before")
    level_before = greatest(prev_headcount, lag(headcount, 2).over(history_window()))
    level_after = least(headcount, lead(headcount).over(history_window()))
    is_intake = prev_headcount.isNotNull() & (
        level_after >= level_before * INTAKE_FACTOR
    )
    intake = struct(
        "period",
        (headcount - prev_headcount).alias("staff"),
        lit(False).alias("is_new"),
    )
    staff_summary = (
        select_preferred_figures(ledger, "headcount")
        .filter(headcount > 0)
        .withColumn("before", neighbour("headcount", -1))
        .withColumn("intake", when(is_intake, intake))
        .groupBy(*BODY_KEYS)
        .agg(
            min_by(headcount, "period").alias("first_staff"),
            max_by(headcount, "period").alias("last_staff"),
            collect_list("intake").alias("intakes"),
        )
    )
    register = organisations.select(
        col("id").alias("organisation_id"),
        "series_id",
        "name",
        "type",
        period_ordinal("start_year", "start_quarter").alias("first_period"),
        period_ordinal("end_year", "end_quarter").alias("last_period"),
    )
    return register.join(staff_summary, list(BODY_KEYS), "left")


def _find_departures(org_summary: DataFrame, links: DataFrame) -> DataFrame:
    """Return organisations that closed with no link, or in a split that leaves residual `staff`."""
    split_flags = links.groupBy(col("predecessor_id").alias("organisation_id")).agg(
        bool_and(col("link_type").eqNullSafe("split")).alias("was_split")
    )
    all_staff_known = count("*") == count("first_staff")
    transferred_staff = (
        succession_edges(links)
        .join(
            org_summary.selectExpr("organisation_id AS target", "first_staff"), "target"
        )
        .groupBy(col("source").alias("organisation_id"))
        .agg(when(all_staff_known, F.sum("first_staff")).alias("passed_on"))
    )
    return (
        org_summary.filter(isnotnull("last_period"))
        .join(split_flags, "organisation_id", "left")
        .join(transferred_staff, "organisation_id", "left")
        .filter(
            f"was_split IS NULL OR (was_split AND last_staff > passed_on * {RESIDUAL_STAFF_FACTOR})"
        )
        .selectExpr(
            "*",
            "last_period AS period",
            "last_period + 1 AS handover",
            "last_staff - coalesce(passed_on, 0) AS staff",
        )
    )


def _find_arrivals(org_summary: DataFrame, links: DataFrame) -> DataFrame:
    """Return new organisations and intakes that do not follow a recorded predecessor's closure."""
    linked_arrivals = (
        succession_edges(links)
        .join(
            org_summary.selectExpr("organisation_id AS source", "last_period"), "source"
        )
        .selectExpr("target AS organisation_id", "last_period + 1 AS period")
    )
    creation_event = expr(
        "struct(first_period AS period, first_staff AS staff, true AS is_new)"
    )
    return (
        org_summary.select(
            "*", inline(array_append(coalesce("intakes", array()), creation_event))
        )
        .filter(isnotnull("period"))
        .join(linked_arrivals, linked_arrivals.columns, "left_anti")
        .withColumn("handover", col("period"))
    )


def _add_event_features(
    events: DataFrame, group_spells: DataFrame, flag_col: str
) -> DataFrame:
    """Add the organisation's group at the time of each event, and its tokenised name."""
    # A department is its own group, as is its successor under another id. A sentinel lets them match.
    group = expr("if(group_id = organisation_id, 'its own', group_id)")
    return assign_groups(events, group_spells).select(
        *HANDOVER_KEY,
        "organisation_id",
        "name",
        "type",
        "staff",
        flag_col,
        group.alias("group"),
        words(plain_form("name")).alias("words"),
    )


def _sufficient_trait_sets(
    weights: Weights, min_confidence: float
) -> Iterator[frozenset[str]]:
    """Yield the sets of matching traits that can reach `min_confidence`; "word" is a name token."""
    required_gain = log(min_confidence / (1 - min_confidence)) - weights.prior - 1e-9
    gains = {trait: match_weight for trait, (match_weight, _) in weights.traits.items()}
    gains["word"] = weights.name
    for size in range(len(gains) + 1):
        for subset in combinations(gains, size):
            if sum(map(gains.get, subset)) >= required_gain:
                yield frozenset(subset)


def _build_blocking_keys(
    events: DataFrame, side: str, min_confidence: float, size_slack: int
) -> DataFrame:
    """Explode events, as structs named `side`, by the keys of each minimal sufficient trait set."""
    staff_bucket = floor(F.log(STAFF_MATCH_FACTOR, "staff"))
    trait_values = {
        "staff": sequence(staff_bucket - size_slack, staff_bucket + size_slack).cast(
            "array<string>"
        ),
        "group": array("group"),
        "type": array("type"),
        "word": col("words"),
    }

    def extend_keys(keys: Column, trait: str) -> Column:
        values = array_compact(coalesce(trait_values[trait], array()))
        return flatten(
            transform(
                keys, lambda key: transform(values, lambda x: concat_ws("|", key, x))
            )
        )

    trait_sets = {
        x
        for weights in (NEW_BODY_WEIGHTS, INTAKE_WEIGHTS, POOLED_WEIGHTS)
        for x in _sufficient_trait_sets(weights, min_confidence)
    }
    minimal_sets = sorted(
        sorted(traits)
        for traits in trait_sets
        if not any(x < traits for x in trait_sets)
    )
    key_arrays = (
        reduce(extend_keys, traits, array(lit("+".join(traits))))
        for traits in minimal_sets
    )
    blocking_key = explode(concat(array().cast("array<string>"), *key_arrays)).alias(
        "clue"
    )
    return events.select(
        *HANDOVER_KEY, struct(*events.columns).alias(side), blocking_key
    )


def _log_odds(weights: Weights) -> Column:
    """Sum the prior and feature weights into log odds. Null features contribute nothing."""
    total = weights.prior + weights.name * coalesce("name_similarity", lit(0))
    for trait, (match_weight, mismatch_weight) in weights.traits.items():
        is_match = col(f"same_{trait}")
        total += (
            when(is_match, match_weight).when(~is_match, mismatch_weight).otherwise(0.0)
        )
    return total


def _score_candidate_pairs(
    departures: DataFrame, arrivals: DataFrame, min_confidence: float
) -> DataFrame:
    """Return the candidate pairs whose `alone` or `pooled` score reaches `min_confidence`."""
    join_keys = [*HANDOVER_KEY, "clue"]
    ratio = col("staff_ratio")
    old = _build_blocking_keys(departures, "old", min_confidence, size_slack=0)
    new = _build_blocking_keys(arrivals, "new", min_confidence, size_slack=1)
    size_penalty = (
        when(ratio.between(0.1, STAFF_MATCH_FACTOR), 0)
        .when(ratio.isNull(), 0.5)
        .otherwise(4)
    )
    single_log_odds = when(
        col("is_new"), _log_odds(NEW_BODY_WEIGHTS) - size_penalty
    ).otherwise(_log_odds(INTAKE_WEIGHTS))
    return (
        salted_join(
            with_key_counts(new, old, join_keys),
            with_key_counts(old, old, join_keys),
            join_keys,
            "old",
        )
        .filter("old.organisation_id != new.organisation_id")
        .select(
            *HANDOVER_KEY,
            col("old.organisation_id").alias("predecessor_id"),
            col("old.name").alias("predecessor_name"),
            col("new.organisation_id").alias("successor_id"),
            col("new.name").alias("successor_name"),
            "old.was_split",
            "new.is_new",
            (col("new.staff") / col("old.staff")).alias("staff_ratio"),
            jaccard("old.words", "new.words").alias("name_similarity"),
            (col("old.group") == col("new.group")).alias("same_group"),
            (col("old.type") == col("new.type")).alias("same_type"),
        )
        .withColumn(
            "same_staff", ratio.between(1 / STAFF_MATCH_FACTOR, STAFF_MATCH_FACTOR)
        )
        .withColumn("alone", logistic(single_log_odds))
        .withColumn("pooled", when(ratio > 1, logistic(_log_odds(POOLED_WEIGHTS))))
        .filter(greatest("alone", "pooled") >= min_confidence)
    )


def _select_best_pairs(
    pairs: DataFrame, keys: tuple[str, ...], confidence: Column
) -> DataFrame:
    """Return the pair with the highest `confidence` per key, breaking ties by closest headcount."""
    staff_gap = coalesce(F.abs(F.log("staff_ratio")), lit(float("inf")))
    ranked = pairs.withColumns({"doubt": -confidence, "gap": staff_gap})
    tiebreak_cols = [
        name for name in ("predecessor_id", "successor_id") if name not in keys
    ]
    return first_per_group(ranked, keys, ["doubt", "gap", *tiebreak_cols])


def _pool_departures(pairs: DataFrame, min_confidence: float) -> DataFrame:
    """Return groups of departures that match an arrival better than the top candidate alone.

    Each departure is assigned to its highest-scoring arrival. Headcounts are then accumulated in
    descending confidence order, keeping the prefix that best fits the arrival's headcount.
    """
    candidates = _select_best_pairs(
        pairs, ("predecessor_id",), greatest("alone", "pooled")
    )
    arrival_window = Window.partitionBy(*ARRIVAL_KEY)
    rank_window = arrival_window.orderBy("doubt", "gap", "predecessor_id")
    # Penalise pool size, since adding some small organisation almost always improves the fit slightly.
    cost = struct(col("shortfall") + 0.05 * col("members"), "members", "shortfall")
    return (
        candidates.filter(col("pooled") >= min_confidence)
        .withColumn("members", row_number().over(rank_window))
        .withColumn(
            "shortfall", F.abs(F.log(F.sum(1 / col("staff_ratio")).over(rank_window)))
        )
        .withColumn("best", F.min(cost).over(arrival_window))
        .filter("members <= best.members AND best.members > 1")
        .filter(col("best.shortfall") <= log(STAFF_MATCH_FACTOR))
    )


def infer_successions(
    ledger: DataFrame,
    organisations: DataFrame,
    group_spells: DataFrame,
    links: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Infer the most likely predecessors of each unlinked staff arrival, with the match evidence.

    Prefers a pool of predecessors whose headcounts sum to the arrival's, then the best single match.
    """
    if not 0 < min_confidence < 1:
        raise ValueError(
            f"min_confidence must lie between 0 and 1, not at {min_confidence}"
        )
    org_summary = materialize(_summarise_organisations(ledger, organisations))
    departures = materialize(
        _add_event_features(
            _find_departures(org_summary, links), group_spells, "was_split"
        )
    )
    arrivals = materialize(
        _add_event_features(_find_arrivals(org_summary, links), group_spells, "is_new")
    )
    pairs = materialize(_score_candidate_pairs(departures, arrivals, min_confidence))
    pooled_matches = materialize(_pool_departures(pairs, min_confidence))
    unpooled = pairs.join(pooled_matches, list(ARRIVAL_KEY), "left_anti")
    unpooled = unpooled.join(pooled_matches, "predecessor_id", "left_anti")
    single_matches = _select_best_pairs(
        unpooled.filter(col("alone") >= min_confidence), ARRIVAL_KEY, col("alone")
    )

    def format_links(
        matches: DataFrame, link_type: Column, confidence_col: str
    ) -> DataFrame:
        return matches.select(
            "series_id",
            *(
                f"{side}_{field}"
                for side in ("predecessor", "successor")
                for field in ("id", "name")
            ),
            link_type.alias("link_type"),
            *year_and_quarter("handover"),
            *("staff_ratio", "name_similarity", "same_group", "same_type"),
            col(confidence_col).alias("confidence"),
        )

    is_split = col("was_split") | (col("staff_ratio") < 1 / STAFF_MATCH_FACTOR)
    link_type = first_matching_label(
        {"merger": ~col("is_new"), "split": is_split}, otherwise="rename"
    )
    return format_links(single_matches, link_type, "alone").union(
        format_links(pooled_matches, lit("merger"), "pooled")
    )
