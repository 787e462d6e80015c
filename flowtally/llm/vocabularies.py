"""Read tokenizer files. Their content is broadcast to tasks, so executors need no local copy."""

import os

from pyspark.sql import SparkSession

from flowtally.sources import files


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a text file from any Spark-readable folder, defaulting to the local TOKENIZER_DIR."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    content = files.read_text(spark, f"{folder}/{name}")
    if content is None:
        raise FileNotFoundError(f"{folder}/{name}")
    return content
