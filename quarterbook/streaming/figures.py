"""Incremental maintenance of preferred figures, group totals and revisions from ledger rows.

Each query takes a stream of ledger `rows`, or None to consume changes to its own store's ledger.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quarterbook.analytics.groups import aggregate_by_group
from quarterbook.conventions import ORIGINAL, RESTATED
from quarterbook.functions.periods import period_ordinal
from quarterbook.operators.grouping import (
    semi_join,
    anti_join,
    salted_join,
    split_by_group_size,
    skew_splittable_join,
    with_key_counts,
)
from quarterbook.operators.vintages import (
    BODY_QUARTER_KEYS,
    SERIES_QUARTER_KEYS,
    filter_body_rows,
    preferred_vintage,
)
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.schemas import LEDGER_COLUMNS
from quarterbook.sources.store import Store, Table, Transaction
from quarterbook.sources.tables import (
    COUNTED_FIGURES,
    CURRENT_FIGURES,
    GROUP_TOTALS,
    PAIRABLE_ROWS,
    REVISION_PAIRS,
)
from quarterbook.streaming.batches import stream_ledger_changes

# Organisation-quarter keys with at most this many rows use a plain join, without skew handling.
SMALL_GROUP_MAX_ROWS = 32


def upsert_preferred(
    transaction: Transaction, table: Table, rows: DataFrame
) -> DataFrame:
    """Append to `table` the `rows` that become the preferred vintage, and return them.

    Rows are ranked by a fixed ordering, so the result is independent of arrival order. Only keys
    present in `rows` are ranked, and nothing else is written.
    """
    incoming = rows.select(*LEDGER_COLUMNS, lit(True).alias("is_new"))
    existing = semi_join(
        transaction.look_up(table, rows), rows.select(*BODY_QUARTER_KEYS).distinct()
    )
    preferred = preferred_vintage(
        incoming.union(existing.withColumn("is_new", lit(False)))
    )
    return transaction.append(table, preferred.filter("is_new"))


def stream_preferred_vintage(
    rows: DataFrame | None, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain the preferred row per organisation and quarter in the `current_figures` table."""

    def upsert_batch(transaction: Transaction, batch: DataFrame) -> None:
        upsert_preferred(transaction, CURRENT_FIGURES, batch)

    return stream_ledger_changes(rows, store, [CURRENT_FIGURES], upsert_batch, interval)


def update_group_totals(
    transaction: Transaction, rows: DataFrame, group_spells: DataFrame
) -> None:
    """Upsert `rows` and append the changed group totals, tagged with the store's `version`.

    Totals are recomputed from the preferred rows, so superseded figures drop out automatically.
    """
    is_initial_load = not transaction.segments(COUNTED_FIGURES)
    preferred = upsert_preferred(transaction, COUNTED_FIGURES, filter_body_rows(rows))
    affected_keys = preferred.select(*SERIES_QUARTER_KEYS).distinct()
    if not is_initial_load:
        preferred = semi_join(
            transaction.look_up(COUNTED_FIGURES, affected_keys), affected_keys
        )
    existing = semi_join(
        transaction.look_up(GROUP_TOTALS, affected_keys), affected_keys
    ).drop("version")
    recomputed = aggregate_by_group(
        preferred.withColumn("period", period_ordinal()), group_spells
    )
    empty_groups = anti_join(
        existing, recomputed.select(*SERIES_QUARTER_KEYS, "group_id")
    )
    changes = anti_join(recomputed, existing).unionByName(
        empty_groups.withColumn("members", lit(0))
    )
    transaction.append(
        GROUP_TOTALS, changes.withColumn("version", lit(transaction.version + 1))
    )


def stream_group_totals(
    rows: DataFrame | None, inputs: Inputs, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain preferred-vintage staff totals per group and quarter in the `group_totals` table."""

    def aggregate_batch(transaction: Transaction, batch: DataFrame) -> None:
        batch = inputs.with_comparable_ids(batch)
        update_group_totals(transaction, batch, inputs.read("group_spells"))

    return stream_ledger_changes(
        rows, store, [GROUP_TOTALS, COUNTED_FIGURES], aggregate_batch, interval
    )


def revision_pairs(rows: DataFrame) -> DataFrame:
    """Pair each original with every restatement whose figures differ, where either row `is_new`.

    Most keys have few rows and use a single join. For skewed keys, originals are first joined to
    the distinct restated figures, and only the differing ones are joined back to their rows. This
    avoids pairing duplicates with equal figures, however many there are.
    """
    join_keys = list(BODY_QUARTER_KEYS)
    version = struct(struct("headcount", "fte").alias("figures"), "is_new")
    is_new_revision = (
        "original.figures != restated.figures AND (original.is_new OR restated.is_new)"
    )

    def split_by_vintage(df: DataFrame) -> Iterator[DataFrame]:
        for vintage, name in ((ORIGINAL, "original"), (RESTATED, "restated")):
            vintage_rows = df.filter(col("original") == vintage)
            yield vintage_rows.select(
                *join_keys, version.alias(name), col("id").alias(f"{name}_id")
            )

    unskewed, skewed = split_by_group_size(rows, join_keys, SMALL_GROUP_MAX_ROWS)
    unskewed_originals, unskewed_restatements = split_by_vintage(unskewed)
    unskewed_pairs = unskewed_originals.join(unskewed_restatements, join_keys).filter(
        is_new_revision
    )

    originals, restatements = split_by_vintage(skewed)
    versions = restatements.groupBy(*join_keys, "restated").agg(
        count("*").alias("copies")
    )
    join_sides = (
        with_key_counts(side, versions, join_keys) for side in (originals, versions)
    )
    revised = salted_join(*join_sides, join_keys, "restated").filter(is_new_revision)
    figure_exprs = [
        f"{name}.figures.{figure} AS {name}_{figure}"
        for figure in ("headcount", "fte")
        for name in ("original", "restated")
    ]
    restated_with_counts = skew_splittable_join(
        restatements, versions, [*join_keys, "restated"]
    )
    join_sides = (
        side.withColumnRenamed("copies", "key_rows")
        for side in (revised, restated_with_counts)
    )
    pairs = salted_join(
        *join_sides, [*join_keys, "restated"], "restated_id"
    ).unionByName(unskewed_pairs)
    return pairs.selectExpr("original_id", "restated_id", *join_keys, *figure_exprs)


def announce_revisions(transaction: Transaction, rows: DataFrame) -> None:
    """Store `rows` as join state for later batches, and append the revision pairs they complete."""
    pairable = rows.filter(col("original").isin(ORIGINAL, RESTATED)).dropna(
        subset=BODY_QUARTER_KEYS
    )
    join_state = transaction.look_up(PAIRABLE_ROWS, pairable)
    existing = semi_join(join_state, pairable.select(*BODY_QUARTER_KEYS).distinct())
    appended = transaction.append(
        PAIRABLE_ROWS, pairable.join(existing, "id", "left_anti")
    )
    combined = appended.selectExpr("*", "true AS is_new").union(
        existing.selectExpr("*", "false")
    )
    transaction.append(REVISION_PAIRS, revision_pairs(combined))


def stream_revision_pairs(
    rows: DataFrame | None, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each revision to the `revision_pairs` table once both of its rows have arrived."""
    return stream_ledger_changes(
        rows, store, [REVISION_PAIRS, PAIRABLE_ROWS], announce_revisions, interval
    )
