import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from quarterbook.llm.stages import run_stages
from tests.support import to_sorted_tuples


@pytest.fixture
def started():
    return []


@pytest.fixture
def keeping(started):
    def make_filter_stage(name, condition):
        def stage(spark, docs, inputs):
            started.append(name)
            return docs.filter(condition)

        return name, stage

    return make_filter_stage


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, tmp_path, started, keeping
):
    docs = spark.range(10, numPartitions=2)
    even_stage = keeping("even", "id % 2 = 0")
    failing_stage = keeping("small", assert_true(col("id") < 8, "interrupted").isNull())
    with pytest.raises(PySparkException, match="interrupted"):
        run_stages([even_stage, failing_stage], docs, "inputs", str(tmp_path))
    for _ in range(2):
        result = run_stages(
            [even_stage, keeping("small", "id < 5")], docs, "inputs", str(tmp_path)
        )
        assert to_sorted_tuples(result) == [(0,), (2,), (4,)]
    assert started == ["even", "small", "small"]
    checkpoints = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("*.json"))
    ]
    assert [checkpoint["rows"] for checkpoint in checkpoints] == [5, 3]


def test_changing_inputs_or_output_invalidates_checkpoints(
    spark, tmp_path, started, keeping
):
    docs = spark.range(4)
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "output")
    stages = [keeping("even", "id % 2 = 0"), keeping("large", "id > 0")]
    run_stages(stages, docs, "inputs", work_dir)
    run_stages(stages, docs, "inputs", work_dir, output_dir)
    assert started == ["even", "large", "large"]
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == [(2,)]
    assert (
        to_sorted_tuples(run_stages(stages, spark.range(0), "empty inputs", work_dir))
        == []
    )
