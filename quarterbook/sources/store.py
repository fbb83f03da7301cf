"""A file-based store of Spark tables with atomic multi-table commits.

Spark's built-in `append` and `overwrite` modes expose partial output to readers, and `overwrite`
deletes the old table first. Here every write goes to a new folder and becomes visible only once a
small commit file references it:

    <root>/<table>/write=<id>/year=2026/quarter=1/part-...
    <root>/_commits/0000000007.json

An interrupted job therefore leaves the tables unchanged, and earlier versions stay readable. Data
files are never modified or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr
from pyspark.sql.types import StructType

from quarterbook.errors import ConcurrentWriteError, SetupError
from quarterbook.operators.columns import enforce_schema
from quarterbook.operators.vintages import filter_periods
from quarterbook.sources.files import FileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A transformation that recomputes each row's derived columns from its other columns.
Derivation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A stored table definition. Partitioning `by_quarter` needs series, year and quarter columns.

    `years_together` shuffles by year instead of by quarter before writing. This suits rows that
    arrive grouped by organisation, whose repeated strings then compress well.
    `by_series` sorts by series, so a series filter can skip most of each file.
    `settle` implements merge-on-read: changes are appended, and this function merges them on read.
    """

    name: str
    schema: str
    by_quarter: bool = False
    years_together: bool = False
    by_series: bool = False
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    settle: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by year and quarter, plus a hash of the series ID when `shards` > 1.

    Updates rewrite whole partitions, so sharding limits write amplification for large quarters.
    """

    shards: int

    @property
    def columns(self) -> list[str]:
        """The partition columns."""
        return ["year", "quarter", "shard"] if self.shards > 1 else ["year", "quarter"]

    @property
    def folder(self) -> str:
        """The SQL expression for a row's partition path, such as "year=2026/quarter=1"."""
        levels = (
            f"'{c}=' || coalesce(string({c}), '{NULL_PARTITION}')" for c in self.columns
        )
        return f"concat_ws('/', {', '.join(levels)})"

    def within(self, folders: Iterable[str]) -> str:
        """Build a SQL predicate that matches rows whose partition path is in `folders`."""
        in_list = ", ".join(f"'{folder}'" for folder in folders)
        return f"{self.folder} IN ({in_list})" if in_list else "false"

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add the `shard` partition column if there are multiple shards."""
        shard_expr = f"pmod(xxhash64(bigint(series_id)), {self.shards}) AS shard"
        return df.selectExpr("*", shard_expr) if self.shards > 1 else df


@dataclass
class Segment:
    """The output of one write, listing its partitions and those superseded by later writes."""

    path: str
    adopted: bool = False
    partitions: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)


class Store:
    """The versioned tables under `root`. The first commit fixes the number of `shards`."""

    def __init__(self, spark: SparkSession, root: str, shards: int = 1):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self.shards = shards
        self.commit_folder = f"{self.root}/_commits"

    def commit_file(self, version: int) -> str:
        """Return the path of the commit file for `version`."""
        return f"{self.commit_folder}/{version:010d}.json"

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""

        def is_unused(version: int) -> bool:
            return not self.files.exists(self.commit_file(version))

        # Versions are contiguous, so binary search finds the latest without a directory listing.
        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of all tables as of `version`, which defaults to the latest."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of `table`."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit all writes in the block atomically. Nothing is committed if it raises."""
        transaction = Transaction(self, self.version())
        yield transaction
        transaction.commit()


class Snapshot:
    """The tables as of one commit, plus the `marks` that jobs use to checkpoint their progress."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.version = version
        self._recorded = {"shards": store.shards, "tables": {}, "marks": {}}
        if version:
            self._recorded = json.loads(
                store.files.read_text(store.commit_file(version))
            )
        self.marks = dict(self._recorded["marks"])
        self._partitioning = Partitioning(self._recorded["shards"])
        self._segments = {
            name: [Segment(**segment) for segment in segments]
            for name, segments in self._recorded["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether `table` has ever been written."""
        return table.name in self._segments

    def segments(self, table: Table) -> list[Segment]:
        """Return the segments that make up `table`, oldest first."""
        return list(self._segments.get(table.name, []))

    def locations(self, table: Table) -> list[str]:
        """Return the data folders of `table`. A fully overwritten table has only one."""
        return [self._location(segment) for segment in self.segments(table)]

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared schema. The result is empty if it was never written."""
        return table.settle(self._scan(table, self.segments(table)))

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read in full each partition of `table` that a row in `df` maps to."""
        return self._partitions(table, self._places(df) if self.segments(table) else [])

    def look_up(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the same partitions as `read_around`, filtered to the `series_id` range of `df`."""
        partitions = self._places(df) if self.segments(table) else []
        bounds = [
            bound for p in partitions for bound in p.series if bound is not None
        ] or [0]
        stored_df = self._partitions(table, partitions)
        return stored_df.filter(col("series_id").between(min(bounds), max(bounds)))

    def _places(self, df: DataFrame) -> list[Row]:
        """Collect the partitions that `df` maps to, at most one per quarter and shard."""
        layout = self._partitioning
        folder = expr(layout.folder).alias("folder")
        series_range = array(F.min("series_id"), F.max("series_id")).alias("series")
        return (
            layout.with_shard(df)
            .groupBy(folder, "year", "quarter")
            .agg(series_range)
            .collect()
        )

    def _partitions(self, table: Table, partitions: Sequence[Row]) -> DataFrame:
        predicate = self._partitioning.within(p.folder for p in partitions)
        stored_df = self._scan(table, self.segments(table), predicate)
        return table.settle(
            filter_periods(stored_df, {(p.year, p.quarter) for p in partitions})
        )

    def bookmark(self, table: Table) -> list:
        """Return the current state of `table` as a bookmark that can be stored in `marks`."""
        return [[segment.path, segment.superseded] for segment in self.segments(table)]

    def appended_since(self, table: Table, bookmark: list) -> DataFrame | None:
        """Return rows appended since `bookmark`, or None if the changes were not append-only."""
        if self.bookmark(table)[: len(bookmark)] != bookmark:
            return None
        return self._scan(table, self.segments(table)[len(bookmark) :])

    def _location(self, segment: Segment) -> str:
        return segment.path if segment.adopted else f"{self.store.root}/{segment.path}"

    def _scan(
        self, table: Table, segments: Sequence[Segment], predicate: str = "true"
    ) -> DataFrame:
        spark = self.store.spark
        schema = StructType.fromDDL(table.schema)
        if not segments:
            return spark.createDataFrame([], schema).limit(0)
        path_groups = defaultdict(list)
        for segment in segments:
            path_groups[segment.adopted, tuple(segment.superseded)].append(
                self._location(segment)
            )
        scans = []
        for (adopted, superseded), paths in path_groups.items():
            reader = (
                spark.read.format(table.format).options(**table.options).schema(schema)
            )
            if adopted:
                df = self._partitioning.with_shard(reader.load(paths))
            else:
                df = reader.load(paths, basePath=f"{self.store.root}/{table.name}")
            active_df = df.filter(
                f"{predicate} AND NOT {self._partitioning.within(superseded)}"
            )
            scans.append(active_df.selectExpr(*(f"`{name}`" for name in schema.names)))
        return reduce(DataFrame.union, scans)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes; other readers see them only after commit.

    Each write returns its rows as stored.
    """

    def adopt(self, table: Table, path: str) -> None:
        """Initialise `table` as a shallow clone of the files at `path`, which are never modified."""
        fs = FileSystem(self.store.spark, path)
        if not fs.exists(path):
            raise SetupError(f"There is no {table.name} at {path}")
        self._segments[table.name] = [Segment(fs.qualified(path), adopted=True)]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to `table`."""
        new_segments = self._write(table, df)
        self._segments[table.name] = self.segments(table) + new_segments
        return self._scan(table, new_segments)

    def replace(
        self, table: Table, df: DataFrame, rederive: Derivation | None = None
    ) -> DataFrame:
        """Overwrite `table` with `df`.

        Columns that `rederive` can recompute are excluded from the pre-write shuffle.
        """
        self._segments[table.name] = self._write(table, df, rederive)
        return self.read(table)

    def clear(self, *tables: Table) -> None:
        """Truncate `tables`."""
        self._segments |= {table.name: [] for table in tables}

    def replace_partitions(
        self, table: Table, df: DataFrame, removed_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite each partition touched by `df` or `removed_df` with its rows from `df`."""
        new_segments = self._write(table, df)
        replaced = {
            partition for segment in new_segments for partition in segment.partitions
        }
        if removed_df is not None:
            replaced.update(partition.folder for partition in self._places(removed_df))
        remaining = []
        for old in self.segments(table):
            superseded = replaced.union(old.superseded)
            if not old.adopted:
                superseded.intersection_update(old.partitions)
            if old.adopted or len(superseded) < len(old.partitions):
                remaining.append(
                    Segment(old.path, old.adopted, old.partitions, sorted(superseded))
                )
        self._segments[table.name] = remaining + new_segments
        return self._scan(table, new_segments)

    def commit(self) -> None:
        """Commit the next version, unless nothing changed."""
        tables = {
            name: [asdict(s) for s in segments]
            for name, segments in self._segments.items()
        }
        state = self._recorded | {"tables": tables, "marks": self.marks}
        if state == self._recorded:
            return
        path = self.store.commit_file(self.version + 1)
        try:
            self.store.files.create_text(path, json.dumps(state))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.store.root} changed during this job"
            ) from exc

    def _write(
        self, table: Table, df: DataFrame, rederive: Derivation | None = None
    ) -> list[Segment]:
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        segment = Segment(f"{table.name}/write={write_id}")
        folder = self._location(segment)
        df = enforce_schema(df, StructType.fromDDL(table.schema))
        if not table.by_quarter:
            df = df.orderBy("series_id") if table.by_series else df
            df.write.save(folder, table.format, **table.options)
            return [segment]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        columns = self._partitioning.columns
        shuffle_keys = [
            c for c in columns if not (table.years_together and c == "quarter")
        ]
        rebalanced_df = self._partitioning.with_shard(df).hint(
            "rebalance", *shuffle_keys
        )
        rebalanced_df = rederive(rebalanced_df) if rederive else rebalanced_df
        rebalanced_df.write.save(
            folder, table.format, partitionBy=columns, **table.options
        )
        partition_paths = self.store.files.glob(folder + "/*=*" * len(columns))
        segment.partitions = [
            path.removeprefix(f"{folder}/") for path in partition_paths
        ]
        return [segment] if partition_paths else []
