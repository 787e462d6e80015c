"""Incrementally ingest the ledger and quote feed into the store. Spark tracks processed files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.jobs.ingest import compact_ledger, ingest
from flowtally.jobs.rates import merge_quotes
from flowtally.operators.joins import estimated_bytes
from flowtally.operators.valuation import HistoricPricing, IntervalPricing
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES, Ledger, StoredLedger
from flowtally.sources.store import Store
from flowtally.streaming.runner import union_feeds, select_feed, start_foreach_batch

# Raw tables up to this size (one typical input split) are not worth ingesting.
MAX_SCANNED_BYTES = 128 * 2**20

_LEDGER_JOB_NAME = "stream_ledger"


def start_ledger(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest each micro-batch of ledger files as one increment, and compact settled days."""
    feeds = union_feeds(inputs, LEDGER_TABLES)
    store.ledger.pointer.require_feed(_LEDGER_JOB_NAME)

    def process_batch(events: DataFrame, batch: int) -> None:
        increment = Ledger(*(select_feed(events, name) for name in LEDGER_TABLES))
        ingest(increment, store, batch, feed=_LEDGER_JOB_NAME)
        compact_ledger(store)

    return start_foreach_batch(feeds, process_batch, store, _LEDGER_JOB_NAME, every)


def start_rate_intervals(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the validity interval of each rate. Quotes may arrive out of order."""

    def process_batch(quotes: DataFrame, _batch: int) -> None:
        merge_quotes(quotes, store)

    return start_foreach_batch(
        inputs.stream("rate_history"), process_batch, store, "stream_intervals", every
    )


def ingest_new_files(inputs: Inputs, store: Store) -> None:
    """Ingest the ledger and quote files that have arrived since the last call."""
    inputs.verify(*LEDGER_TABLES, "rate_history")
    queries = [
        start_job(inputs, store) for start_job in (start_ledger, start_rate_intervals)
    ]
    run_concurrently(inputs.spark, [query.awaitTermination for query in queries])


def _exceeds_scan_limit(inputs: Inputs, *table_names: str) -> bool:
    return (
        sum(estimated_bytes(inputs.table(name)) for name in table_names)
        > MAX_SCANNED_BYTES
    )


def ledger_for_updates(
    inputs: Inputs, store: Store, filed: bool | None = None
) -> Ledger:
    """Return the full ledger from the raw input or, if `filed`, from the store after ingestion.

    An update scans the entire raw ledger, but only the relevant days of a stored one. By default,
    ingestion starts once the raw tables exceed `MAX_SCANNED_BYTES`, unless another job writes the
    stored ledger. Cursors remain valid across the switch. Input files may be added but must never
    be rewritten.
    """
    if filed is None:
        feed = store.ledger.pointer.state().get("feed")
        filed = (
            feed == _LEDGER_JOB_NAME
            if feed
            else _exceeds_scan_limit(inputs, *LEDGER_TABLES)
        )
    if not filed:
        return inputs.ledger()
    start_ledger(inputs, store).awaitTermination()
    return StoredLedger.read(store.ledger)


def pricing_for_updates(
    inputs: Inputs, store: Store, filed: bool | None = None
) -> HistoricPricing:
    """Return historical pricing from the raw quotes or, if `filed`, from updated stored intervals.

    By default, intervals are used if they already exist or the quotes exceed `MAX_SCANNED_BYTES`.
    """
    if filed is None:
        filed = store.rate_intervals.is_written() or _exceeds_scan_limit(
            inputs, "rate_history"
        )
    if not filed:
        return HistoricPricing.read(inputs)
    start_rate_intervals(inputs, store).awaitTermination()
    return IntervalPricing.stored(store, inputs.table("asset_metadata"))
