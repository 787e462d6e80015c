"""File utilities for any Hadoop-compatible file system: local, HDFS or object store."""

from contextlib import closing
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. A literal path matches itself if it exists."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or ()
    return max((status.getModificationTime() for status in statuses), default=None)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def publish_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staging directory to its final path, making it visible to readers."""
    fs, hadoop_path = _resolve_path(spark, staged)
    if not fs.rename(hadoop_path, _resolve_path(spark, path)[1]):
        raise OSError(f"could not publish {staged} as {path}")


def register_created_directory(path: str) -> None:
    """Register a directory as created by this run. The path must never have been used before."""
    _made_in_this_run.add(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this run created it."""
    if path in _made_in_this_run:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)
        _made_in_this_run.remove(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())
