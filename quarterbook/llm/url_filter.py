"""URL allowlists and blocklists, applied with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is of its
subpaths. Keys sharing a prefix form an interval in sort order, and any two such intervals are nested
or disjoint. A single scan over rules and URLs, sorted together, therefore finds each URL's matching
rules. It keeps only a stack of nested rules in memory, so there can be as many rules as URLs.
"""

import string
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    translate,
)

from quarterbook.llm.frames import Batches, bounded_sample
from quarterbook.operators.grouping import get_shuffle_partitions, skew_splittable_join
from quarterbook.workspace import materialize_as_table

URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
# Keys sampled per range partition, used to choose boundaries that balance partition sizes.
SAMPLES_PER_RANGE = 32
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
MAX_KEY_SENTINEL = b"\xff"


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """`www.example.net` as `net.example.www.`; the last dot keeps `examples.net` out."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _full_key(host_key: Column | str, path: Column | str) -> Column:
    return concat(host_key, lit("?"), path)


def _match_sorted_prefixes(batches: Batches) -> Batches:
    """Scan a sorted partition and pair each point with every prefix that matches its key."""
    stack: list[bytes] = []
    for batch in batches:
        point_indices, prefixes = [], []
        events = zip(batch["key"].to_pylist(), batch["is_point"].to_pylist())
        for row_index, (key, is_point) in enumerate(events):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if is_point:
                point_indices += [row_index] * len(stack)
                prefixes += stack
            else:
                stack.append(key)
        matched = batch.drop_columns(["key", "is_point"]).take(
            pa.array(point_indices, pa.int64())
        )
        yield matched.append_column("prefix", pa.array(prefixes, pa.binary()))


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join `points` to each distinct `prefix` that their `key` starts with, and drop `key`.

    Points are range-partitioned by key into roughly equal partitions. Each prefix is replicated to
    every partition its interval overlaps, so tasks are independent. Equal keys land in the same
    partition, so keys should be distinct to avoid skew.
    """
    points = materialize_as_table(points.withColumn("key", col("key").cast("binary")))
    sample = bounded_sample(
        points.select("key"), SAMPLES_PER_RANGE * get_shuffle_partitions(points), "key"
    )
    boundaries = sorted(bytes(row.key) for row in sample.collect())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]

    @arrow_udf("int")
    def get_partition_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    partition_ids = sequence(
        get_partition_id("key"), get_partition_id(concat("key", lit(MAX_KEY_SENTINEL)))
    )
    replicated_prefixes = (
        prefixes.select(col("prefix").cast("binary").alias("key"))
        .distinct()
        .select(
            "key", lit(False).alias("is_point"), explode(partition_ids).alias("range")
        )
    )
    return (
        points.withColumns({"is_point": lit(True), "range": get_partition_id("key")})
        .unionByName(replicated_prefixes, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .drop("range")
        .sortWithinPartitions("key", "is_point")
        .mapInArrow(
            _match_sorted_prefixes,
            points.withColumn("prefix", col("key")).drop("key").schema,
        )
        .withColumn("prefix", col("prefix").cast("string"))
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = substr("rule", length(host) + 1)
    return (
        rules.filter(~col("rule").rlike("[?#]") & col("verdict").isin("allow", "block"))
        .groupBy(
            concat(host, path).alias("rule"),
            _host_key(host).alias("host_key"),
            _full_key(_host_key(host), path).alias("prefix"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict)` for each row of `pages`, based on its `url`.

    `rules` holds a `rule` such as `example.net/en/` and a `verdict` of `allow` or `block`; other
    rows are ignored. A rule matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence; ties go to `block`, then to the last rule in sort order.
    An unmatched URL gets a null rule and the `default` verdict.

    The host follows the first `://`, with A-Z lowercased, and the path ends at `?` or `#`.
    Both are empty for a null URL or one without `://`. Duplicate rows are preserved, and other
    columns are not read. Skewed hosts are distributed across tasks by path.
    """
    host, path = (
        coalesce(regexp_extract("url", URL_PARTS_PATTERN, n), lit("")) for n in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    normalised_rules = _normalise_rules(rules)
    distinct_urls = urls.select("host", "path").distinct()
    host_matches = prefix_join(
        distinct_urls.withColumn("key", _full_key(_host_key(col("host")), "path")),
        normalised_rules.select(col("host_key").alias("prefix")),
    )
    # Many subdomains can share a path, so append the host to keep the join keys distinct.
    path_key = concat(_full_key("prefix", "path"), lit("#"), "host").alias("key")
    path_matches = prefix_join(
        host_matches.select("host", "path", path_key), normalised_rules
    )
    best_matches = (
        skew_splittable_join(path_matches, normalised_rules, ["prefix"])
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    urls_with_rules = skew_splittable_join(urls, best_matches, ["host", "path"], "left")
    return urls_with_rules.select("page_id", "host", "path", "winner.rule", verdict)
