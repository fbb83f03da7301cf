"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from quarterbook.errors import SetupError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    A session on one machine that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SetupError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quarterbook-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the output of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, for reuse or to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count_if(condition).alias("matching"))
    )
    return materialized, observation.get["matching"]


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back.

    This has more startup overhead than a checkpoint, but large datasets read back faster. Spark
    also gets accurate size statistics, so it can choose a broadcast join before any shuffle.
    """
    folder = new_run_folder(df.sparkSession, "stage")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
