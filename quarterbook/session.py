"""SparkSession setup and default configuration for quarterbook jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.app.name": "quarterbook",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The jobs rely on AQE to choose broadcast joins by size and to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load overflows the default 100-class codegen cache, which would make every batch recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. With `spark-submit`, set `master` on the command line."""
    builder = SparkSession.builder.config(map=DEFAULT_SPARK_CONF | dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()
