"""Build a Spark session tuned for these jobs.

Results never depend on these settings, so any other session works too.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Streaming state grows with the ledger, so store it on disk: one RocksDB instance per operator
# and partition.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The ledger is skewed toward a few agents and tokens. Split skewed join partitions even when
    # that adds a downstream shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches are often small but span many partitions. Write their files in parallel and list
    # them without launching a separate Spark job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **ROCKSDB_STATE_CONFIG,
    # Every micro-batch runs the same plans, which together exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down each micro-batch and iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and partition counts come from spark-submit."""
    settings = {**DEFAULT_SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("flowtally").config(map=settings).getOrCreate()
