"""Run vectorized Python over texts inside Spark tasks, in slices of a few megabytes."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from flowtally.sources import files
from flowtally.sources.scratch import new_scratch_path

SLICE_SIZE = 2 * 2**20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    submitted_as_archive = not _PACKAGE.is_dir()
    if submitted_as_archive or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package, and cap the Arrow batch size unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_SIZE)


def iter_and_release_memory[T](results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release freed memory to the operating system.

    Workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace null text with an empty string and any invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `SLICE_SIZE` bytes or list items, without splitting any row."""
    size_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = size_func(values).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_SIZE, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a string or array column."""
    _configure_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            values[row_slice]
            for values in batches
            for row_slice in _iter_slices(values)
        )
        return iter_and_release_memory(map(func, slices))

    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to slices of `df`, sized by its `text` column.

    `func` returns any number of rows as a dict of column arrays.
    """
    _configure_session(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_slices(batch["text"])
        )
        return iter_and_release_memory(map(pa.record_batch, map(func, slices)))

    return df.mapInArrow(apply, schema)


class WordMemo(dict):
    """A bounded cache of a function's results for short words.

    When full, it evicts the newest half of its entries, since frequent words tend to be seen first.
    """

    CAPACITY = 300_000
    LONGEST_WORD = 40

    def __init__(self, func: Callable[[str], object]):
        self._function = func

    def __missing__(self, word: str):
        result = self._function(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.CAPACITY:
                for _ in range(self.CAPACITY // 2):
                    self.popitem()
            self[word] = result
        return result
