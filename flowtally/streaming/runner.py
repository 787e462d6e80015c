"""Union several tables into one stream, and start streaming queries checkpointed in the store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowtally.operators.joins import union_all
from flowtally.session import ROCKSDB_STATE_CONFIG
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import select_input_columns
from flowtally.sources.scratch import scratch_scope, scratch_table
from flowtally.sources.store import Store

_query_start_lock = Lock()


def union_feeds(inputs: Inputs, feeds: Sequence[str]) -> DataFrame:
    """Union several tables into one stream, tagged by `feed`, so that they share micro-batches."""
    return union_all(
        *(inputs.stream(name).selectExpr("*", f"'{name}' AS feed") for name in feeds)
    )


def select_feed(events: DataFrame, name: str) -> DataFrame:
    """Select one table's rows from a micro-batch of a unioned stream."""
    return select_input_columns(events.where(f"feed = '{name}'"), name)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store config, unless the session sets any of its keys.

    A query copies the session config on start, so the overrides can be unset afterwards.
    """
    with _query_start_lock:
        is_configured = any(spark.conf.get(key, None) for key in ROCKSDB_STATE_CONFIG)
        overrides = {} if is_configured else ROCKSDB_STATE_CONFIG
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)


def start(
    writer: DataStreamWriter, store: Store, job: str, every: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", store.stream_checkpoint(job))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _use_rocksdb_state_store(store.spark):
        return writer.trigger(**trigger).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    job: str,
    every: str | None,
    prepare_batch: Callable[[DataFrame, int], DataFrame] = lambda df, _batch: df,
    *,
    read_once: bool = False,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch. It must be idempotent, as batches can be retried.

    The output of `prepare_batch` is first materialized to a scratch table, so it is computed once
    however often it is read. Set `read_once` to skip this if it is only read once. All scratch
    tables created for a batch are deleted when the batch ends.
    """

    @scratch_scope()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = prepare_batch(batch_df, batch_id)
        process_batch(
            prepared_df if read_once else scratch_table(prepared_df, store.spark),
            batch_id,
        )

    return start(stream_df.writeStream.foreachBatch(handle_batch), store, job, every)
