"""Query plans scale to large and skewed tables."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from quarterbook import workspace
from quarterbook.audits.register import name_overlaps
from quarterbook.catalog import discover_queries
from quarterbook.errors import SetupError
from quarterbook.matching.names import similar_organisations
from quarterbook.operators.grouping import broadcast_if_small, skew_splittable_join
from quarterbook.operators.temporal import resolve_entity_id
from quarterbook.operators.vintages import filter_periods
from quarterbook.releases.upkeep import roster_changes
from quarterbook.sources.inputs import Inputs
from quarterbook.sources.ledger import append_ledger
from quarterbook.sources.tables import LEDGER
from quarterbook.streaming import figures
from quarterbook.streaming.figures import revision_pairs
from tests.small_release import REGISTER, entry, make_sheet_grid, ledger_row, sheet
from tests.support import assert_same_rows, make_input_df, to_sorted_tuples

# These settings make a megabyte of data behave like gigabytes would under Spark's defaults.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        if isinstance(query, str):
            query = discover_queries()[query](spark, sample_dir)
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "release_vintage_rows",
        "ledger_integrity_audit",
        "register_name_overlaps",
        "group_change_breakdown",
        "suggest_name_matches",
        "approx_similar_organisations",
    ],
)
def test_plan_has_no_python_udf_nested_loop_or_single_partition(plan_of, name):
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian|SinglePartition", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(year,2023), EqualTo(quarter,1)" in plan_of("ledger_quarter_extract")
    [read_schema] = re.findall("ReadSchema: (.*)", plan_of("organisation_growth"))
    assert "fte" in read_schema and "headcount" not in read_schema


def test_quarter_filter_prunes_partitions(spark, store, plan_of):
    ledger_df = make_input_df(
        spark, "staff_ledger", [ledger_row("a", 1), ledger_row("b", 2)]
    )
    with store.transaction() as transaction:
        append_ledger(transaction, ledger_df)
    quarter_df = filter_periods(store.read(LEDGER), [(2025, 2)], "Original")
    assert re.search(
        r"PartitionFilters: .*year#\d+ = 2025.*quarter#\d+ = 2", plan_of(quarter_df)
    )
    assert to_sorted_tuples(quarter_df, "id") == [("b",)]


def make_skewed_df(spark):
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "md5(string(id)) AS id",
        "1L AS series_id",
        "if(id % 3 = 0, 'Salt Office', string(id)) AS organisation_name",
        "2025 AS year",
        "1 AS quarter",
    )


def largest_task_share(df):
    pdf = df.select(spark_partition_id().alias("task"), "*").toPandas()
    return pdf.task.value_counts(normalize=True).max()


def test_entity_resolution_distributes_hot_key_across_tasks(spark):
    register_df = make_input_df(spark, "organisations", REGISTER)
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            largest_task_share(resolve_entity_id(make_skewed_df(spark), register_df))
            < 0.1
        )


def test_broadcast_hint_applies_only_within_row_limit(spark, plan_of):
    with settings(spark, LARGE_SCALE_CONF):
        for num_rows, is_broadcast in ((10, True), (11, False)):
            joined_df = spark.range(100).join(
                broadcast_if_small(spark.range(num_rows), max_rows=10), "id"
            )
            assert ("BroadcastHashJoin" in plan_of(joined_df)) == is_broadcast


def test_skewed_join_to_aggregate_splits_only_with_skew_splittable_join(spark):
    skewed_df = make_skewed_df(spark)
    join_keys = ["organisation_name"]
    counts_df = skewed_df.groupBy(*join_keys).count()
    with settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(skewed_df.join(counts_df, join_keys)) > 0.33
        assert (
            largest_task_share(skew_splittable_join(skewed_df, counts_df, join_keys))
            < 0.1
        )


def test_materialized_files_are_written_to_checkpoint_dir(spark):
    [file_path] = workspace.materialize_as_table(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reads_inputs_from_catalog(spark):
    register_df = make_input_df(spark, "organisations", REGISTER)
    register_df.withColumn("series_id", lit("1")).createOrReplaceTempView("bodies")
    inputs = Inputs(spark, locations={"organisations": "table:bodies"})
    assert_same_rows(inputs.read("organisations"), register_df)


def assert_pairs_balanced(pairs_df, expected_count):
    """Assert the pair count, and that no task produces over 25% under default AQE settings."""
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= expected_count / 4
    )


@pytest.mark.parametrize("pair_up", [name_overlaps, similar_organisations])
def test_pairs_for_one_name_are_balanced_across_tasks(spark, pair_up):
    organisations = [REGISTER[0] | {"id": f"body {n}"} for n in range(2000)]
    assert_pairs_balanced(
        pair_up(make_input_df(spark, "organisations", organisations)), 2000 * 1999 // 2
    )


@pytest.mark.parametrize("versions", [1, 1500])
def test_revision_pairs_for_one_figure_are_balanced_across_tasks(spark, versions):
    rows = [ledger_row(f"first {n}", 1, fte=-1) for n in range(1500)]
    rows += [
        ledger_row(f"then {n}", 1, original="Restated", fte=n % versions)
        for n in range(1500)
    ]
    batch_df = make_input_df(spark, "staff_ledger", rows).withColumn(
        "is_new", lit(True)
    )
    assert_pairs_balanced(revision_pairs(batch_df), 1500 * 1500)


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module's function and record the row count of its first argument on each call."""

    def spy_on(module, func_name):
        row_counts = []
        original_func = getattr(module, func_name)

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original_func(df, *args)

        monkeypatch.setattr(module, func_name, wrapper)
        return row_counts

    return spy_on


def test_rosters_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    manifest_df = make_input_df(spark, "release_manifest", [entry(1, 2)])
    roster_changes(
        manifest_df,
        make_input_df(spark, "release_sheets", sheet(1, make_sheet_grid(2))),
    ).explain()
    assert re.findall(r"(\w+Join) \[roster_id", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_only_hot_keys_use_salted_join(spark, rows_given_to):
    rows = [ledger_row(f"copy {n:02}", 1, fte=1) for n in range(40)]
    rows += [ledger_row("revised", 2, fte=1), ledger_row("upheld", 3, fte=None)]
    rows += [
        ledger_row(f"then {n}", n, original="Restated", fte=None) for n in (1, 2, 3)
    ]
    salted_row_counts = rows_given_to(figures, "salted_join")
    pairs_df = revision_pairs(
        make_input_df(spark, "staff_ledger", rows).withColumn("is_new", lit(True))
    )
    expected = [*((f"copy {n:02}", "then 1") for n in range(40)), ("revised", "then 2")]
    assert to_sorted_tuples(pairs_df, "original_id", "restated_id") == expected
    assert salted_row_counts == [40, 40]
