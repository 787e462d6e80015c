"""Compute table-level aggregates from Parquet footer statistics."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Aggregate pushdown requires the DataSource V2 Parquet reader, which is not the default.
_AGGREGATE_PUSHDOWN_CONFIG = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@lru_cache(maxsize=8)
def _get_footer_session(spark: SparkSession) -> SparkSession:
    """Return a separate session for aggregate pushdown, leaving the caller's reader unchanged."""
    session = spark.newSession()
    for key, value in _AGGREGATE_PUSHDOWN_CONFIG.items():
        session.conf.set(key, value)
    return session


def read_footer_max(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> DataFrame:
    """Return a single-row DataFrame with a column's maximum, without reading any data pages.

    Spark looks up statistics by column position, so `schema` must match the files' own schema.
    """
    return (
        _get_footer_session(spark).read.schema(schema).parquet(path).agg(F.max(column))
    )


def try_read_footer_max(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> int | None:
    """Return the `read_footer_max` value, or None if null or a file lacks usable statistics."""
    try:
        return read_footer_max(spark, path, schema, column).first()[0]
    except Py4JJavaError as error:
        if "createAggInternalRowFromFooter" not in str(error):
            raise
        return None
