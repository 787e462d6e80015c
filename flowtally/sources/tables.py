"""Parquet tables that commit data and job state atomically.

A table is a regular partitioned directory, so Spark's partition discovery and pruning apply. Each
write gets an ID and goes to new directories such as `day=20003/write_id=7`. Saving that ID to the
table's commit pointer publishes the write, superseding the earlier directories of its partitions.

Concurrent writers to the same table are not supported.
"""

import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flowtally.functions.columns import is_in, named
from flowtally.sources import files
from flowtally.sources.scratch import COMPRESSION, Metrics

# Retain superseded directories for this many more writes, so in-flight readers can finish.
KEPT_WRITES = 3
# Compact a partition into a single directory after this many appends.
MAX_APPENDS = 16

# Job state to save with a commit, or a function that derives it from the write metrics.
State = Mapping[str, Any] | Callable[[Metrics], Mapping[str, Any]]

_EMPTY_STATE: Mapping[str, Any] = MappingProxyType({})
# Small pages let Parquet's page index skip most of a sorted file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Directories superseded during this run: table path -> directory path -> superseding write ID.
_superseded_directories: dict[str, dict[str, int]] = defaultdict(dict)


@dataclass(frozen=True)
class StateFile:
    """Small JSON state that persists across job runs, such as a cursor.

    Saves alternate between two files, so an interrupted save leaves the previous state intact.
    """

    spark: SparkSession
    path: str

    def load(self) -> dict[str, Any]:
        """Return the latest saved state. Its `sequence` is the number of saves so far."""
        states = [{"sequence": 0}]
        for sequence in (0, 1):
            with suppress(json.JSONDecodeError):
                states.append(
                    json.loads(files.read_text(self.spark, self._file(sequence)) or "")
                )
        return max(states, key=lambda state: state["sequence"])

    def save(self, **updates: Any) -> None:
        """Merge `updates` into the saved state."""
        state = self.load() | updates
        state["sequence"] += 1
        files.write_text(self.spark, self._file(state["sequence"]), json.dumps(state))

    def _file(self, sequence: int) -> str:
        return f"{self.path}.{sequence % 2}.json"


class Commit(NamedTuple):
    """A table version: all writes up to `write_id`, except the interrupted ones in `abandoned`."""

    write_id: int
    abandoned: Collection[int]


class CommitPointer(StateFile):
    """Tracks committed writes and the state of the job that writes the table."""

    def current(self) -> Commit:
        metadata = self.load()
        return Commit(metadata.get("committed", 0), metadata.get("abandoned", ()))

    def state(self) -> dict[str, Any]:
        return self.load().get("state", {})

    def save_state(self, **updates: Any) -> None:
        self.save(state=self.state() | updates)

    def require_feed(self, feed: str) -> None:
        """Raise if the state belongs to another feed, since batch IDs are specific to a feed."""
        if (saved_feed := self.state().get("feed", feed)) != feed:
            raise ValueError(
                f"{self.path.rpartition('/')[0]} is maintained by {saved_feed}, not {feed}"
            )

    def begin(self) -> int:
        """Allocate the next write ID. IDs are never reused, so interrupted writes stay invisible."""
        metadata = {"begun": 0, "committed": 0, "abandoned": []} | self.load()
        interrupted_ids = (
            [metadata["begun"]] if metadata["begun"] > metadata["committed"] else []
        )
        self.save(
            begun=metadata["begun"] + 1,
            abandoned=metadata["abandoned"] + interrupted_ids,
        )
        return metadata["begun"] + 1

    def commit(self, write_id: int, state: Mapping[str, Any]) -> None:
        self.save(committed=write_id, state=self.state() | dict(state))


class PartitionDirectory(NamedTuple):
    """The directory holding one write's output for one partition."""

    path: str
    partition: tuple[int, ...]
    write_id: int
    appended: bool


def _get_live_directories(
    directories: Collection[PartitionDirectory], commit: Commit
) -> set[PartitionDirectory]:
    """Return the directories of each partition's latest committed overwrite and later appends."""
    committed = [
        directory
        for directory in sorted(directories, key=lambda directory: directory.write_id)
        if directory.write_id <= commit.write_id
        and directory.write_id not in commit.abandoned
    ]
    last_overwrite_ids = {d.partition: d.write_id for d in committed if not d.appended}
    return {
        d for d in committed if d.write_id >= last_overwrite_ids.get(d.partition, 0)
    }


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Table:
    """A table with a declared schema and integer partition columns. Reads as empty until written.

    Files are sorted by `sort_by`. In a `clustered` table they also hold disjoint ranges of those
    columns, so a filter on the first sort column matches about one file per partition.
    Tables that share a `pointer_path` can be committed together.

    `combine` is applied to the rows of a write after repartitioning. In a clustered table it can
    group by the partition and sort columns without an extra shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    clustered: bool = False
    pointer_path: str | None = None
    combine: Callable[[DataFrame], DataFrame] = lambda df: df

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def pointer(self) -> CommitPointer:
        return CommitPointer(self.spark, self.pointer_path or f"{self.path}/_current")

    def create(self) -> None:
        files.make_directory(self.spark, self.path)

    def is_written(self) -> bool:
        return self.pointer.current().write_id > 0

    def state(self) -> dict[str, Any]:
        """Return the job state committed with the data."""
        return self.pointer.state()

    def partitions(self, written_after: int = 0) -> set[int]:
        """Return the top-level partition values, optionally only those changed after a write ID."""
        live_dirs = _get_live_directories(self._folders(), self.pointer.current())
        return {d.partition[0] for d in live_dirs if d.write_id > written_after}

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of the latest commit or a recent one. Supports partition pruning."""
        return self._read(commit or self.pointer.current(), None)

    def read_partitions(self, values: Collection[int]) -> DataFrame:
        """Read the given top-level partitions without listing the files of the others."""
        return self._read(self.pointer.current(), values)

    def replace(self, df: DataFrame, state: State = _EMPTY_STATE) -> None:
        """Overwrite the whole table. `df` may be derived from its current contents."""
        self.replace_partitions(df, state, {d.partition for d in self._folders()})

    def replace_partitions(
        self,
        df: DataFrame,
        state: State = _EMPTY_STATE,
        also: Collection[tuple[int, ...]] = (),
        **aggregates: str | Column,
    ) -> Metrics:
        """Overwrite the partitions present in `df`, plus those in `also`, which may end up empty.

        Returns `row_count` and the given aggregates, which may reference columns of `df` that are
        not in the table schema.
        """
        return self._commit(
            df.withColumn("appended", lit(False)), state, also, aggregates
        )

    def stage(
        self,
        df: DataFrame,
        write_id: int,
        also: Collection[tuple[int, ...]] = (),
        **aggregates: str | Column,
    ) -> Metrics:
        """Write `df` under an ID from the commit pointer. The caller must commit and `expire`.

        In the returned metrics, `touched` holds the affected top-level partition values.
        """
        observation = Observation()
        partition_expr = (*self.partition_by, "0")[0]
        metric_exprs = named(
            row_count="count(*)", touched=f"collect_set({partition_expr})", **aggregates
        )
        self._save(
            self.combine(self._distributed(df))
            .observe(observation, *metric_exprs)
            .withColumn("write_id", lit(write_id).cast("long"))
            .select(*dict.fromkeys([*self.columns, *self._levels]))
        )
        for partition in also:
            values = dict(
                zip(self.partition_by, partition), appended="false", write_id=write_id
            )
            segments = (f"{name}={values[name]}" for name in self._levels)
            files.make_directory(self.spark, "/".join([self.path, *segments]))
        metrics = observation.get
        metrics["touched"] = {
            *metrics["touched"],
            *(value for key in also for value in key[:1]),
        }
        for directory in self._folders(metrics["touched"]):
            if directory.write_id == write_id:
                files.register_created_directory(directory.path)
        return metrics

    def expire(self, touched: Collection[int]) -> None:
        """Delete directories this run wrote and superseded at least `KEPT_WRITES` writes ago.

        Call this after a commit.
        """
        commit = self.pointer.current()
        directories = self._folders(touched)
        superseded = _superseded_directories[self.path]
        for directory in directories - _get_live_directories(directories, commit):
            superseded.setdefault(directory.path, commit.write_id)
        for path in [
            path
            for path, write_id in superseded.items()
            if write_id <= commit.write_id - KEPT_WRITES
        ]:
            files.remove_own(self.spark, path)
            del superseded[path]

    def leftovers(self) -> list[str]:
        """List the table's obsolete directories. Those written by earlier runs stay on disk."""
        commit = self.pointer.current()
        directories = self._folders()
        inactive_dirs = directories - _get_live_directories(directories, commit)
        return sorted(d.path for d in inactive_dirs if d.write_id <= commit.write_id)

    @property
    def _levels(self) -> tuple[str, ...]:
        """The columns that make up a `PartitionDirectory` path, outermost first."""
        return (*self.partition_by, "write_id")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, write_id BIGINT"

    def _commit(
        self, df: DataFrame, state: State, also: Collection[tuple], aggregates: Mapping
    ) -> Metrics:
        write_id = self.pointer.begin()
        metrics = self.stage(df, write_id, also, **aggregates)
        self.pointer.commit(write_id, state(metrics) if callable(state) else state)
        self.expire(metrics["touched"])
        return metrics

    def _folders(
        self, values: Collection[int] | None = None
    ) -> set[PartitionDirectory]:
        """List directories, committed or not, optionally filtered by top-level partition value."""
        segments = [f"{name}=*" for name in self._levels]
        if values is not None and self.partition_by:
            segments[0] = f"{self.partition_by[0]}={{{','.join(map(str, values))}}}"

        def parse_path(path: str) -> PartitionDirectory:
            spec = dict(re.findall(r"/(\w+)=([^/]*)", path))
            partition = tuple(int(spec[name]) for name in self.partition_by)
            return PartitionDirectory(
                path, partition, int(spec["write_id"]), spec.get("appended") == "true"
            )

        return set(
            map(
                parse_path, files.matching(self.spark, "/".join([self.path, *segments]))
            )
        )

    def _read(self, commit: Commit, values: Collection[int] | None) -> DataFrame:
        directories = self._folders(values)
        if not (live_dirs := _get_live_directories(directories, commit)):
            return _create_empty_df(self.spark, self.schema)
        key_expr = f"concat_ws('/', {', '.join([*self.partition_by, 'write_id'])})"
        inactive_keys = (
            "/".join(map(str, (*d.partition, d.write_id)))
            for d in directories - live_dirs
        )
        return (
            self._scan(directories, whole=values is None)
            .where(
                (col("write_id") <= commit.write_id) & ~is_in(key_expr, inactive_keys)
            )
            .selectExpr(*self.columns)
        )

    def _scan(
        self, directories: Collection[PartitionDirectory], whole: bool
    ) -> DataFrame:
        paths = [self.path] if whole else [d.path for d in directories]
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths)

    def _distributed(self, df: DataFrame) -> DataFrame:
        """Repartition so that large partitions span many tasks and small ones get a single file."""
        if self.clustered:
            return df.repartitionByRange(*self.partition_by, *self.sort_by)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _save(self, df: DataFrame, *subpartition_columns: str) -> None:
        partition_columns = (*self._levels, *subpartition_columns)
        (
            df.sortWithinPartitions(*partition_columns, *self.sort_by)
            .write.options(**(_SMALL_PAGE_OPTIONS if self.clustered else {}))
            .parquet(
                self.path,
                mode="append",
                partitionBy=list(partition_columns),
                compression=COMPRESSION,
            )
        )


@dataclass(frozen=True)
class AppendableTable(Table):
    """A table that also supports appending to its partitions."""

    def append(
        self, df: DataFrame, state: State = _EMPTY_STATE, **aggregates: str | Column
    ) -> Metrics:
        """Append `df` in one commit, then compact any affected partitions that are fragmented."""
        metrics = self._commit(
            df.withColumn("appended", lit(True)), state, (), aggregates
        )
        if fragmented_partitions := self.scattered(MAX_APPENDS, metrics["touched"]):
            values = [
                value for partition in fragmented_partitions for value in partition[:1]
            ]
            self.replace_partitions(self.read_partitions(values))
        return metrics

    def append_batch(self, df: DataFrame, batch: int, **state: Any) -> None:
        """Append a micro-batch idempotently, skipping it if a previous attempt committed it."""
        if self.state().get("batch") != batch:
            self.append(df, {"batch": batch, **state})

    def scattered(
        self, min_directories: int, values: Collection[int] | None = None
    ) -> set[tuple[int, ...]]:
        """Return the partitions fragmented across at least `min_directories` live directories."""
        live_dirs = _get_live_directories(self._folders(values), self.pointer.current())
        dir_counts = Counter(d.partition for d in live_dirs)
        return {
            partition
            for partition, count in dir_counts.items()
            if count >= min_directories
        }

    @property
    def _levels(self) -> tuple[str, ...]:
        return (*self.partition_by, "appended", "write_id")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, appended BOOLEAN, write_id BIGINT"


@dataclass(frozen=True)
class StreamSink:
    """A streaming sink that writes one subdirectory per micro-batch.

    Each batch is written to a hidden staging directory and then renamed. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    spark: SparkSession
    path: str
    schema: str

    def append_batch(self, df: DataFrame, batch: int) -> None:
        """Append a micro-batch idempotently, skipping it if a previous attempt committed it."""
        batch_path = f"{self.path}/batch-{batch:d}"
        staging_path = f"{self.path}/_staged-{uuid.uuid4().hex}"
        if not files.matching(self.spark, batch_path):
            df.write.parquet(staging_path, compression=COMPRESSION)
            files.publish_folder(self.spark, staging_path, batch_path)

    def read(self) -> DataFrame:
        if not files.matching(self.spark, self.path):
            return _create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads batches as they are committed."""
        files.make_directory(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)
