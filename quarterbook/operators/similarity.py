"""Exact similarity joins on text, without comparing all pairs.

Names share most of their words ("Department for", "Service"), so both joins look a text up by its
rarest pieces only, taking just enough pieces that no true match can be missed. Pieces that are
still crowded are spread over many tasks. Inputs are distinct `(scope, text)` rows, and texts match
only within their scope.
"""

from fractions import Fraction
from functools import reduce
from operator import xor
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    levenshtein,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from quarterbook.functions.text import jaccard, trigrams
from quarterbook.operators.grouping import (
    BLOCK_ROWS,
    salted_join,
    skew_splittable_join,
    repartition_across_tasks,
)
from quarterbook.workspace import materialize

NGRAM_LENGTH = 3

# The length of a trigram set's signature, in 64-bit words.
SIGNATURE_WORDS = 4


def _with_ngram_counts(pieces: DataFrame, crowding: DataFrame) -> DataFrame:
    """Add `key_rows`. As a left join, this can never broadcast the exploded `pieces`."""
    return skew_splittable_join(pieces, crowding, crowding.columns[:-1], "left")


def _with_parity_signatures(texts: DataFrame) -> DataFrame:
    """Add `letters` and `couples`: 63 bits, one flipped for each run of one or two code points.

    An edit takes away at most one letter and two couples, and brings at most as many.
    """

    def parity(width: int) -> Column:
        def of_text(text: str) -> int:
            runs = (text[at : at + width] for at in range(len(text) - width + 1))
            return reduce(xor, (1 << crc32(run.encode()) % 63 for run in runs), 0)

        @arrow_udf("long")
        def parities(column: pa.Array) -> pa.Array:
            return pa.array(
                [of_text(text or "") for text in column.to_pylist()], pa.int64()
            )

        return parities("text")

    return texts.select(
        "scope", "text", parity(1).alias("letters"), parity(2).alias("couples")
    )


def _explode_ngrams(
    texts: DataFrame, scopes: DataFrame, max_distance: int
) -> DataFrame:
    """Every `piece` up to its scope's `widest`, with the code points `before` and `after` it.

    A text that edits could replace altogether is found by its length, so through an empty piece.
    """
    narrowest = f"if(length(text) <= {2 * max_distance} OR widest = 0, 0, 1)"
    widths = expr(f"sequence({narrowest}, least(length(text), widest))")
    starts = expr("sequence(0, if(width > 0, length(text) - width, 0))")
    return (
        skew_splittable_join(texts, scopes, ["scope"])
        .withColumn("width", explode(widths))
        .withColumn("before", explode(starts))
        .selectExpr(
            *texts.columns,
            "substring(text, before + 1, width) AS piece",
            "before",
            "length(text) - before - width AS after",
        )
    )


def _select_min_cost_ngrams(offers: Column, number: int) -> Column:
    """`number` disjoint pieces, left to right, with the least `cost` among the sorted `offers`."""

    def choose(starts: list[int], ends: list[int], costs: list[float]) -> list[int]:
        # best[end][k]: the cost and the offers of the cheapest k pieces that stop by `end`.
        best = [[(0.0, []), *[(float("inf"), [0])] * number]]
        for offer, (start, end, cost) in enumerate(zip(starts, ends, costs)):
            if end == len(best):
                best.append(best[-1].copy())
            for k, (so_far, chosen) in enumerate(
                best[start][:number] if start < end else ()
            ):
                if so_far + cost < best[end][k + 1][0]:
                    best[end][k + 1] = (so_far + cost, [*chosen, offer])
        return best[-1][number][1]

    @arrow_udf("array<int>")
    def choices(starts: pa.Array, ends: pa.Array, costs: pa.Array) -> pa.Array:
        arrays = (
            column.to_numpy(zero_copy_only=False) for column in (starts, ends, costs)
        )
        lists = ((row.tolist() for row in rows) for rows in arrays)
        return pa.array(list(map(choose, *lists)), pa.list_(pa.int32()))

    return transform(
        choices(offers.before, offers.end, offers.cost), lambda at: offers[at]
    )


def edit_candidates(
    probes: DataFrame, texts: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The distinct `(scope, text, match)` that could be within `max_distance` edits.

    Of any `max_distance + 1` disjoint pieces of a probe, some piece i survives whole, with at most
    i edits before it and the rest after it (Li and others, "Pass-Join", 2011). Each probe picks the
    pieces, of any width and place, that the fewest texts have near that place. So names that share
    a long stem are looked up by what sets them apart, if need be a letter at a time.

    Names made of a few common words still meet a fixed share of all others. Their parities turn
    those pairs away within the join, so that they are never shuffled.
    """
    is_self_join = probes is texts
    texts = materialize(_with_parity_signatures(texts))
    probes = texts if is_self_join else materialize(_with_parity_signatures(probes))
    probe = ["scope", "text", "letters", "couples"]
    as_match = {"text": "match", "letters": "match_letters", "couples": "match_couples"}
    # A scope with fewer texts than a name has pieces is searched faster by length alone.
    widest = when(count("*") > block_rows // 16, NGRAM_LENGTH).otherwise(0)
    scopes = texts.groupBy("scope").agg(widest.alias("widest"))
    pieces = _explode_ngrams(texts, scopes, max_distance).withColumnsRenamed(as_match)
    # Texts that have the piece further off count a little, since edits may shift it there.
    crowding = (
        pieces.groupBy("scope", "piece", "before")
        .agg(count("*").alias("texts"))
        .withColumn(
            "key_rows", F.max("texts").over(Window.partitionBy("scope", "piece"))
        )
        .withColumn("shift", explode(lit(list(range(-max_distance, max_distance + 1)))))
        .groupBy("scope", "piece", expr("before + shift AS before"), "key_rows")
        .agg(expr("sum(texts / pow(1 + abs(shift), 3)) AS cost"))
    )
    offer = struct(
        (col("before") + F.length("piece")).alias("end"),
        "before",
        "after",
        "piece",
        expr("coalesce(cost, 0) AS cost"),
        "key_rows",
    )
    offered = _explode_ngrams(probes, scopes, max_distance)
    chosen = materialize(
        skew_splittable_join(offered, crowding, ["scope", "piece", "before"], "left")
        .groupBy(*probe)
        .agg(sort_array(collect_list(offer)).alias("offers"))
        .select(
            *probe,
            _select_min_cost_ngrams(col("offers"), max_distance + 1).alias("best"),
        )
        .select(*probe, posexplode("best").alias("rank", "offer"))
        .select(*probe, "rank", "offer.*")
        .filter(isnotnull("key_rows"))
    )

    def shifted(length: str, edits: Column) -> Column:
        shortest = greatest(col(length) - edits, lit(0))
        return explode(sequence(shortest, col(length) + edits))

    lookups = chosen.withColumn("before", shifted("before", col("rank"))).withColumn(
        "after", shifted("after", max_distance - col("rank"))
    )
    wanted = chosen.select("scope", "piece", "key_rows").distinct()
    index = skew_splittable_join(pieces, wanted, ["scope", "piece"])
    within_reach = expr(
        f"bit_count(couples ^ match_couples) <= {4 * max_distance} "
        f"AND bit_count(letters ^ match_letters) <= {2 * max_distance}"
    )
    place = ["scope", "piece", "before", "after"]
    found = salted_join(lookups, index, place, "match", block_rows, within_reach)
    return found.select("scope", "text", "match").distinct()


def edit_distance_join(
    probes: DataFrame, texts: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """`(scope, text, match, distance)` for each probe and text within `max_distance` edits."""
    # As the output of a generator, the distance is measured once, after copies of a pair are gone.
    distance = explode(array(levenshtein("text", "match", max_distance))).alias(
        "distance"
    )
    candidates = edit_candidates(probes, texts, max_distance, block_rows)
    return candidates.select("*", distance).filter("distance >= 0")


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """The smallest whole number that is at least `fraction` of `size`."""
    return ceil(size * fraction.numerator / fraction.denominator)


def _signature_bit_exprs() -> list[str]:
    """SQL for the bit that `gram` flips in each word of a signature; 0 in all words but one."""
    bit = f"pmod(hash(gram), {64 * SIGNATURE_WORDS})"
    flip = f"shiftleft(1L, {bit} % 64)"
    return [f"if({bit} div 64 = {word}, {flip}, 0)" for word in range(SIGNATURE_WORDS)]


def _scope_only_prefixes(texts: DataFrame) -> DataFrame:
    """Like `_fronts`, but one row per text, under an empty `gram` that its whole scope shares."""
    signature = array(*(expr(f"bit_xor({flip})") for flip in _signature_bit_exprs()))
    return (
        texts.selectExpr("scope", "text", "explode(grams) AS gram")
        .groupBy("scope", "text")
        .agg(count("*").alias("size"), signature.alias("bits"))
        .selectExpr("*", "'' AS gram", "size AS remaining", "1L AS key_rows")
    )


def _fronts(texts: DataFrame, bound: Fraction) -> DataFrame:
    """Each text's rarest trigrams: so many that a match must share one of them.

    `remaining` counts the trigrams from this one on. `bits` has one bit flipped for each trigram.
    """
    grams = texts.selectExpr(
        "scope", "text", "bigint(size(grams)) AS size", "explode(grams) AS gram"
    )
    crowding = grams.groupBy("scope", "gram").agg(count("*").alias("key_rows"))
    rarest_first = Window.partitionBy("scope", "text").orderBy("key_rows", "gram")
    whole_text = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signature = (
        expr(f"bit_xor({flip})").over(whole_text) for flip in _signature_bit_exprs()
    )
    remaining = col("size") - row_number().over(rarest_first) + 1
    return (
        _with_ngram_counts(grams, crowding)
        .withColumns({"remaining": remaining, "bits": array(*signature)})
        .filter(
            (col("remaining") >= _ceil_fraction(col("size"), bound))
            & (col("key_rows") > 1)
        )
    )


def trigram_self_join(
    texts: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """`(scope, text, match, similarity)`, once per pair of texts whose trigram sets are alike.

    `similarity` is the Jaccard index, at least `threshold`. With trigrams ordered rarest first, two
    such sets share one near the front of both (Xiao and others, "Efficient similarity joins for
    near duplicate detection", 2008). They also differ in at least as many trigrams as their
    signatures do in bits (Sandes and others, "Bitmap filter", 2020), which turns most candidates
    away in a few instructions.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    bound = Fraction(threshold).limit_denominator(10_000)
    sets = materialize(texts.withColumn("grams", trigrams("text")))
    # In a small scope, comparing all signatures costs less than ranking the trigrams would.
    large = (
        sets.groupBy("scope")
        .count()
        .filter(col("count") > block_rows // 16)
        .drop("count")
    )
    ranked, few = (
        skew_splittable_join(sets, large, ["scope"], how) for how in ("semi", "anti")
    )
    # The texts of a large scope often lie together, and each is about to become many rows.
    fronts = _fronts(repartition_across_tasks(ranked, "text"), bound).unionByName(
        _scope_only_prefixes(few)
    )
    fronts = materialize(fronts)
    as_match = {"text": "match"} | {
        c: f"match_{c}" for c in ("size", "remaining", "bits", "grams")
    }
    # The smaller set of a pair must share more of itself, so a shorter front will do for it.
    shorter_front = col("remaining") >= _ceil_fraction(
        col("size"), 2 * bound / (1 + bound)
    )
    smaller = fronts.filter(shorter_front).withColumnsRenamed(as_match)

    both_sizes = col("size") + col("match_size")
    needed_overlap = _ceil_fraction(both_sizes, bound / (1 + bound))
    differing = " + ".join(
        f"bit_count(bits[{w}] ^ match_bits[{w}])" for w in range(SIGNATURE_WORDS)
    )
    within_reach = expr(differing) <= both_sizes - 2 * needed_overlap
    candidates = (
        salted_join(
            fronts, smaller, ["scope", "gram"], "match", block_rows, within_reach
        )
        .filter(least("remaining", "match_remaining") >= needed_overlap)
        .filter("match_size < size OR (match_size = size AND match < text)")
        .select("scope", "text", "match")
        .distinct()
    )
    return (
        candidates.join(sets, ["scope", "text"])
        .join(sets.withColumnsRenamed(as_match), ["scope", "match"])
        .select(
            "scope",
            "text",
            "match",
            jaccard("grams", "match_grams").alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )
