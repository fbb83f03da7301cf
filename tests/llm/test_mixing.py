import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quarterbook.llm.mixing import (
    mix_sources,
    poisson_count,
    poisson_quantile,
    repetition_rates,
)
from tests.llm.corpus import documents, with_edge_case_rows
from tests.support import make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    source = "CASE WHEN id < 100 THEN 'rare' WHEN id < 2000 THEN 'usual' ELSE 'hot' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 5 + id % 9) AS text", source
    )


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(mean, probability):
        count, cdf = 0, math.exp(-mean)
        while cdf < probability:
            count += 1
            cdf += math.exp(-mean) * mean**count / math.factorial(count)
        return count

    cases = [
        (m, p) for m in (0.0, 0.01, 1.0, 7.5, 64.0) for p in (1e-9, 0.3, 0.9, 1 - 1e-9)
    ]
    counts = make_df(spark, cases, "m double, p double").select(
        poisson_quantile(col("m"), col("p"))
    )
    assert [row[0] for row in counts.collect()] == [
        expected_quantile(*case) for case in cases
    ]


def test_poisson_samples_have_expected_mean_and_variance_at_large_rate(spark):
    samples = (
        spark.range(600).select(poisson_count(lit(1000.0), col("id"))).toArrow()[0]
    )
    assert np.mean(samples) == pytest.approx(1000, rel=0.01)
    assert np.var(samples) == pytest.approx(1000, rel=0.2)


def test_mixture_matches_weights_and_is_globally_sorted_without_python_udfs(lopsided):
    rates = repetition_rates(lopsided, {"rare": 1, "hot": 3, "absent": 5}, epochs=2)
    mixed = mix_sources(lopsided, rates)
    rows = mixed.withColumn("part", spark_partition_id()).toPandas()
    sizes = rows.text.str.len().groupby(rows.source).sum()
    assert dict(sizes) == pytest.approx({"rare": 90_000, "hot": 270_000}, rel=0.03)
    assert rows.shuffle_key.is_monotonic_increasing
    assert rows.part.value_counts().max() < 1.1 * len(rows) / 8
    assert not rows.duplicated(["doc_id", "copy"]).any()
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_sampling_depends_on_seed_not_partitioning(lopsided):
    rates = repetition_rates(lopsided)
    baseline = to_sorted_tuples(mix_sources(lopsided, rates), "doc_id", "copy")
    assert baseline == to_sorted_tuples(
        mix_sources(lopsided.repartition(3), rates), "doc_id", "copy"
    )
    assert baseline != to_sorted_tuples(
        mix_sources(lopsided, rates, seed=1), "doc_id", "copy"
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = documents(spark, with_edge_case_rows(["one", "two"])).where(
        "coalesce(n_chars, 0) < 100"
    )
    mixed = mix_sources(
        docs, repetition_rates(docs, exponent=1, epochs=30, size=lit(1))
    )
    passthrough_cols = [name for name in docs.columns if name != "copy"]
    assert mixed.columns == [
        *passthrough_cols,
        "repetition_rate",
        "copy",
        "shuffle_key",
    ]
    counts = Counter(to_sorted_tuples(mixed, *passthrough_cols))
    assert (
        set(counts) == set(to_sorted_tuples(docs, *passthrough_cols))
        and min(counts.values()) > 10
    )


def test_rejects_negative_weight(lopsided):
    with pytest.raises(ValueError):
        repetition_rates(lopsided, {"hot": -1})
