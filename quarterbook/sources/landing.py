"""Landing folders, where publishers' workbook files arrive.

A file's `source_file` is its path relative to the folder, its series ID is the numeric suffix of
its top-level folder ("northmark-12/2026 Q1.xlsx"), and its `received_at` is its modification time.
A folder may instead store this metadata in a `_receipts` Parquet table, written before the files
it describes. Names starting with "_" or "." are ignored, so write a file under such a name and
rename it once it is complete.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    convert_timezone,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sha2,
    substr,
    when,
)

from quarterbook.errors import SetupError
from quarterbook.operators.grouping import repartition_across_tasks
from quarterbook.sources.files import FileSystem, file_stream
from quarterbook.workspace import materialize, new_run_folder

# Pickle `Folder` by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPTS_FOLDER = "_receipts"
RECEIPTS_SCHEMA = (
    "file string, source_file string, series_id bigint, kind string, "
    "received_at timestamp_ntz, size bigint"
)
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

SERIES_PATH_PATTERN = r"\A[^/]*?([0-9]+)/"

# Matches paths that are valid on every file system, visible to Spark, and free of path traversal.
PORTABLE_PATH_PATTERN = (
    r"\A(?:[A-Za-z0-9][\w ()-]{0,99}/){0,8}[A-Za-z0-9][\w ().-]{0,99}\.xlsx\z"
)


@dataclass(frozen=True)
class Folder:
    """Executor-side access to the files under the fully qualified path `root`."""

    root: str

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        if self.root.startswith("file:"):
            return pyarrow.fs.LocalFileSystem(), self.root.removeprefix("file:")
        return pyarrow.fs.FileSystem.from_uri(self.root.replace("s3a://", "s3://", 1))

    def entries(self, subfolder: str = "") -> list[dict]:
        """Recursively list the `file`, `modified` time and `size` of each entry in `subfolder`.

        Without a subfolder, list only top-level entries. Directories have a null size.
        """
        fs, base_path = self._open()
        selector = pyarrow.fs.FileSelector(
            f"{base_path}/{subfolder}", recursive=bool(subfolder)
        )
        listing = (
            (x.path[len(base_path) :].lstrip("/"), x)
            for x in fs.get_file_info(selector)
        )
        return [
            {"file": name, "modified": entry.mtime, "size": entry.size}
            for name, entry in listing
            if not any(part.startswith(("_", ".")) for part in name.split("/"))
        ]

    def read(self, file: str) -> bytes:
        """Return the contents of `file`."""
        fs, base_path = self._open()
        with fs.open_input_stream(f"{base_path}/{file}", compression=None) as stream:
            return stream.readall()

    def create(self, file: str, content: bytes) -> None:
        """Create `file` atomically, unless it already exists."""
        fs, base_path = self._open()
        path = f"{base_path}/{file}"
        if not fs.get_file_info(path).is_file:
            temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.move(temp_path, path)


@dataclass(frozen=True)
class Workbooks:
    """A set of workbooks in `folder`, with their metadata in `receipts` (see RECEIPTS_SCHEMA)."""

    receipts: DataFrame
    folder: Folder

    def of_kind(self, kind: str) -> "Workbooks":
        """Filter to files whose kind is `kind` or null."""
        return replace(
            self, receipts=self.receipts.filter(coalesce("kind", lit(kind)) == kind)
        )


def _list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List all files, including empty ones that Spark's readers skip. Executors list subfolders."""
    schema = pa.schema(
        {"file": "string", "modified": pa.timestamp("us", "UTC"), "size": "int64"}
    )

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            for subfolder in batch["file"].filter(batch["size"].is_null()).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    folder.entries(subfolder), batch.schema
                )

    top_level_df = spark.createDataFrame(pa.Table.from_pylist(folder.entries(), schema))
    return (
        repartition_across_tasks(top_level_df, "file")
        .mapInArrow(list_subfolders, top_level_df.schema)
        .filter(isnotnull("size"))
    )


def read_landing(spark: SparkSession, folder: str) -> Workbooks:
    """List the workbooks currently in `folder` without opening them."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        raise SetupError(f"There is no landing folder at {folder}")
    root = fs.qualified(folder)
    receipts_df = _list_files(spark, Folder(root)).select(
        "file",
        col("file").alias("source_file"),
        regexp_extract("file", SERIES_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("series_id"),
        lit(None).cast("string").alias("kind"),
        convert_timezone(None, lit("UTC"), "modified").alias("received_at"),
        "size",
    )
    # Materialize the listing before reading receipts, so no listed file is missing its receipt.
    receipts_df = materialize(receipts_df)
    if fs.exists(f"{root}/{RECEIPTS_FOLDER}"):
        recorded_df = spark.read.schema(RECEIPTS_SCHEMA).parquet(
            f"{root}/{RECEIPTS_FOLDER}"
        )
        exprs = [
            f"coalesce(recorded.{c}, seen.{c}) AS {c}" for c in receipts_df.columns[1:]
        ]
        joined_df = receipts_df.alias("seen").join(
            recorded_df.alias("recorded"), "file", "left"
        )
        receipts_df = joined_df.selectExpr("file", *exprs)
    return Workbooks(receipts_df, Folder(root))


def watch_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the relative path (`file`) of each file that arrives in `folder`, without opening it."""
    reader = file_stream(spark, LISTING_SCHEMA, files_per_batch)
    start_pos = len(FileSystem(spark, folder).qualified(folder)) + 2
    listing_df = reader.load(folder, "binaryFile", recursiveFileLookup=True)
    return listing_df.select(substr("path", lit(start_pos)).alias("file"))


def land_workbooks(archive_df: DataFrame, folder: str | None = None) -> str:
    """Extract a `workbook_files` table to a landing folder (new by default) and return its path.

    Executors write the files, skipping any that already exist. A file with a non-portable path is
    stored under a hash of that path.
    """
    spark = archive_df.sparkSession
    folder = folder or new_run_folder(spark, "landing")
    root = FileSystem(spark, folder).qualified(folder)
    source_file = col("source_file")
    hashed_name = concat(sha2(source_file, 256), lit(".bin"))
    files_df = archive_df.withColumn(
        "file",
        when(source_file.rlike(PORTABLE_PATH_PATTERN), source_file).otherwise(
            hashed_name
        ),
    )
    receipts_df = files_df.withColumn("size", length("content").cast("bigint")).drop(
        "content"
    )
    receipts_df.write.parquet(f"{root}/{RECEIPTS_FOLDER}", mode="append")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                Folder(root).create(file.as_py(), content.as_py())
            yield batch.select(["file"])

    files_df.select("file", "content").mapInArrow(write_files, "file string").count()
    return folder
