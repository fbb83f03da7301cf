"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class FileSystem:
    """The Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of `path`, as Spark reports it for input files."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._files.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def read_text(self, path: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a streaming file reader that, unlike Spark's default, does not skip old files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
