"""Run the full statistics service as one stream: rates, catalog, both rollups and snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.periods import DAILY, HOURLY, Grain
from flowtally.jobs.activity import ActivityUpdater
from flowtally.jobs.block_sums import refresh_block_sums
from flowtally.jobs.catalog import apply_fetches
from flowtally.jobs.snapshots import snapshot_pieces
from flowtally.operators.joins import union_all
from flowtally.operators.valuation import CurrentPricing
from flowtally.parallel import run_concurrently
from flowtally.sources.inputs import Inputs, require_non_empty
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.store import Store
from flowtally.streaming.history import StreamHistory
from flowtally.streaming.rates import apply_quotes
from flowtally.streaming.runner import union_feeds, select_feed, start_foreach_batch

_FEEDS = ("rate_history", "metadata_fetches", "balance_checks")
_JOB_NAME = "stream_live"


def _replace_ledger_rows_with_legs(
    history: StreamHistory, events: DataFrame, batch: int
) -> DataFrame:
    """Replace a batch's ledger rows with the legs they complete."""
    legs = history.new_legs(events, batch).selectExpr("*", "'legs' AS feed")
    return union_all(legs, events.where(f"feed IN {_FEEDS}"))


def _process_batch(inputs: Inputs, store: Store, events: DataFrame, batch: int) -> None:
    (present_feeds,) = events.selectExpr("collect_set(feed)").first()
    feeds = {name: select_feed(events, name) for name in _FEEDS}

    tasks = []
    if "rate_history" in present_feeds:
        tasks.append(partial(apply_quotes, store, feeds["rate_history"]))
    if "metadata_fetches" in present_feeds or not store.catalog.is_written():
        initial_catalog = inputs.table("asset_metadata")
        tasks.append(
            partial(apply_fetches, store, initial_catalog, feeds["metadata_fetches"])
        )
    run_concurrently(inputs.spark, tasks)
    pricing = CurrentPricing(store.current_rates.read(), store.catalog.read())

    def update_activity(grain: Grain) -> None:
        updater = ActivityUpdater(store, grain, _JOB_NAME)
        updater.add(events.where("feed = 'legs'"), cursor=batch + 1)
        updater.publish(pricing)
        refresh_block_sums(store, grain)

    tasks = [
        partial(update_activity, grain)
        for grain in (HOURLY, DAILY)
        if "legs" in present_feeds
    ]
    if "balance_checks" in present_feeds:
        balance_checks = feeds["balance_checks"]
        definitions = inputs.table("asset_definitions")
        tasks.append(
            partial(snapshot_pieces, balance_checks, definitions, pricing, store, batch)
        )
    run_concurrently(inputs.spark, tasks)


def start_live(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the three main tables, valuing each row with the prices known at write time.

    The legs and the three other feeds form one stream, so they share a checkpoint and each batch
    applies its quotes and catalog records before valuation. Later quotes never change a stored
    row; a row is only rewritten and revalued when a late leg affects it. A balance check may
    arrive in several parts. The service requires quotes and a catalog in order to start.
    """
    inputs.verify("asset_definitions")
    require_non_empty(inputs.table("rate_history"), "exchange rates")
    require_non_empty(inputs.table("asset_metadata"), "asset metadata")
    events = union_feeds(inputs, (*LEDGER_TABLES, *_FEEDS))
    prepare_batch = partial(
        _replace_ledger_rows_with_legs, StreamHistory(inputs, store, _JOB_NAME)
    )
    return start_foreach_batch(
        events,
        partial(_process_batch, inputs, store),
        store,
        _JOB_NAME,
        every,
        prepare_batch,
    )
