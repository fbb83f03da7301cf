"""Resumable pipeline stages, each checkpointed to Parquet.

A stage is complete only once its metadata record exists, and that record is written atomically.
Partial output from an interrupted attempt is never read, and nothing is ever deleted.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from quarterbook.sources.files import FileSystem

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageRecord:
    """The output location, schema and row count of a completed stage."""

    folder: str
    schema: str
    rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stage's output."""
        return spark.read.schema(self.schema).parquet(self.folder)


def _write_stage_result(df: DataFrame, stage_dir: str) -> StageRecord:
    df.write.parquet(stage_dir)
    row_count = df.sparkSession.read.schema(df.schema).parquet(stage_dir).count()
    return StageRecord(stage_dir, df.schema.toDDL(), row_count)


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    input_dir: str,
    work_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `stages` on `docs`, read from `input_dir`, skipping those checkpointed in `work_dir`.

    Each stage writes to a new directory under `work_dir`. If `output_dir` is given, the last stage
    creates and writes to that instead. Checkpoints are keyed by stage, source path and output path,
    so rerunning a stage also reruns all downstream stages. In-place changes to tables or code are
    not detected: use a new `work_dir`.
    """
    spark, source_dir = docs.sparkSession, input_dir
    fs = FileSystem(spark, work_dir)
    for number, (name, stage) in enumerate(stages, 1):
        target_dir = output_dir if number == len(stages) else None
        checkpoint_key = sha256(
            json.dumps([source_dir, target_dir]).encode()
        ).hexdigest()[:16]
        record_path = f"{work_dir}/{number}-{name}-{checkpoint_key}.json"
        if not fs.exists(record_path):
            stage_dir = target_dir or f"{work_dir}/{number}-{name}-{uuid.uuid4().hex}"
            fs.create_text(
                record_path,
                json.dumps(
                    asdict(
                        _write_stage_result(stage(spark, docs, input_dir), stage_dir)
                    )
                ),
            )
        record = StageRecord(**json.loads(fs.read_text(record_path)))
        log.info("Stage %s: %d rows in %s", name, record.rows, record.folder)
        docs = record.read(spark)
        source_dir = record.folder
    return docs
