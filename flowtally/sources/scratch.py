"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from flowtally.functions.columns import named
from flowtally.sources import files

Metrics = dict[str, Any]

# The data is mostly text-encoded hashes and addresses, which Spark's default codec cannot compress.
COMPRESSION = "zstd"
COMPRESSION_LEVEL_KEY = "parquet.compression.codec.zstd.level"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="flowtally-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in a block or decorated job on exit, even on error.

    DataFrames that read those tables must not be used outside the scope.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame so that it can be reused without recomputation.

    Inside a `scratch_scope` this writes a scratch table, which can be cleaned up but does not
    preserve row order. Otherwise it uses a checkpoint.
    """
    if _scope.get() is not None:
        return scratch_table(rows)
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with(
    rows: DataFrame, **aggregates: str | Column
) -> tuple[DataFrame, Metrics]:
    """Run `materialize` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    return materialize(rows.observe(observation, *named(**aggregates))), observation.get


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, cleanup_stack: ExitStack | None
) -> DataFrame:
    path = new_scratch_path(spark, "table")
    if cleanup_stack is not None:
        files.register_created_directory(path)
        cleanup_stack.callback(files.remove_own, spark, path)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def scratch_table(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back, optionally in another session.

    A table has a known size, whereas a checkpoint inherits the optimizer's size estimate. This
    matters for iterative jobs, where the estimate is multiplied at every join until it is useless.
    """
    return _write_and_reload(rows, spark or rows.sparkSession, _scope.get())


def scratch_table_with_metrics(
    rows: DataFrame, **aggregates: str | Column
) -> tuple[DataFrame, Metrics]:
    """Run `scratch_table` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    return (
        scratch_table(rows.observe(observation, *named(**aggregates))),
        observation.get,
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `scratch_table` whose tables are deleted when the block exits.

    Other scratch tables created in the block are unaffected.
    """
    with ExitStack() as cleanup_stack:
        yield lambda rows: _write_and_reload(rows, spark, cleanup_stack)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that executors can delete the shuffle files of finished jobs.

    Spark only detects unused shuffles during garbage collection, which it otherwise forces every
    30 minutes.
    """
    spark._jvm.System.gc()
