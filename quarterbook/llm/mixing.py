"""Mixing sources to target weights by Poisson replication, in built-in functions alone."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from quarterbook.llm.frames import uniform
from quarterbook.operators.grouping import (
    broadcast_if_small,
    null_safe_join,
    get_shuffle_partitions,
)
from quarterbook.workspace import materialize_as_table

ADDED_COLUMNS = ("repetition_rate", "copy", "shuffle_key")
# The largest mean that is inverted in one piece, well before exp(-mean) loses precision.
MAX_POISSON_MEAN = 64.0


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches `probability`."""

    def state(mass: Column, below: Column, count: Column) -> Column:
        return struct(mass.alias("mass"), below.alias("below"), count.alias("count"))

    def step(so_far: Column, count: Column) -> Column:
        below = so_far["below"] + so_far["mass"]
        passed = when(below < probability, count).otherwise(so_far["count"])
        return state(so_far["mass"] * mean / count, below, passed)

    # Beyond this count, the tail is smaller than a double can tell from nothing.
    counts = sequence(lit(1), ceil(mean + 9 * sqrt(mean) + 12).cast("int"))
    return aggregate(counts, state(exp(-mean), lit(0.0), lit(0)), step)["count"]


def poisson_count(mean: Column, seed: Column) -> Column:
    """A Poisson count that `seed` decides. A large mean is drawn as a sum of smaller ones."""
    parts = greatest(ceil(mean / MAX_POISSON_MEAN), lit(1))
    return aggregate(
        sequence(lit(1).cast("long"), parts),
        lit(0),
        lambda total, part: total + poisson_quantile(mean / parts, uniform(seed, part)),
    )


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """`(source, size, target_share, repetition_rate)`: how often to repeat each source's documents.

    Target shares are in proportion to `weights`, where an unnamed or null source has none. Without
    `weights` they follow the sources' sizes to the power `exponent`, and null is a source too. The
    mixture is `epochs` times as large as the corpus. `size` measures a document, by default in
    characters. A source of no size gets the rate 0, and the others share its weight.
    """
    if not all(
        math.isfinite(x) and x >= 0 for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    measure = greatest(length("text") if size is None else size, lit(0))
    sizes = materialize_as_table(
        docs.groupBy("source").agg(F.sum(measure).alias("size"))
    )
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        entries = (
            lit(x) for source, share in weights.items() for x in (source, float(share))
        )
        weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), "source"
        )
    weight = coalesce(when(col("size") > 0, weight), lit(0.0))
    corpus, all_weights = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / (all_weights or 1.0)
    rate = coalesce(try_divide(share * (epochs * float(corpus or 0)), "size"), lit(0.0))
    return sizes.withColumns({"target_share": share, "repetition_rate": rate})


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Each row of `docs` a Poisson number of times, at its source's rate, in one random order.

    `rates` is as `repetition_rates` gives it; a source that it lacks is left out. All columns stay.
    `repetition_rate`, `copy` (from 1) and `shuffle_key` are added, in place of any of those names.
    Rows are sorted by `shuffle_key` across all partitions. That key is uniform, so the partitions
    are even without a sampling pass, however large one source is.

    Draws depend only on `seed` and `doc_id`, or the text where the id is null. So a retry gives the
    same mixture, and repeated rows get equal counts. Null and empty texts are drawn like others.
    """
    identity = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    rows = docs.drop(*ADDED_COLUMNS).select(
        struct("*").alias("document"), "source", identity.alias("identity")
    )
    rates = broadcast_if_small(rates.select("source", "repetition_rate"))
    count = poisson_count(col("repetition_rate"), col("identity"))
    copies = transform(array_repeat(lit(0), count), lambda _, index: index + 1)
    partitions = get_shuffle_partitions(docs)
    return (
        null_safe_join(rows, rates, ["source"], "inner")
        .withColumn("copy", explode(copies))
        .withColumn("shuffle_key", uniform(lit("order"), "identity", "copy"))
        .select("document.*", *ADDED_COLUMNS)
        .repartitionById(partitions, floor(col("shuffle_key") * partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
    )
