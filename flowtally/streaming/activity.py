"""Build activity tables and leaderboards from the response, unit and output streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.periods import HOURLY, Grain, period_day
from flowtally.jobs.activity import ActivityUpdater
from flowtally.operators.trends import sliding_leaderboards
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.inputs import Inputs
from flowtally.sources.ledger import LEDGER_TABLES
from flowtally.sources.store import Store
from flowtally.streaming.history import StreamHistory
from flowtally.streaming.runner import union_feeds, start_foreach_batch


def _update_activity(
    updater: ActivityUpdater, inputs: Inputs, legs: DataFrame, batch: int
) -> None:
    # Reload rates and the catalog for each batch to pick up newly arrived files.
    pricing = CurrentPricing.read(inputs)
    updater.add(legs, cursor=batch + 1)
    updater.publish(pricing)


def start_activity(
    inputs: Inputs, store: Store, grain: Grain, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain an activity table that equals the rollup of all data received so far.

    There is no watermark: a late leg always updates its own period, regardless of which source row
    arrived last. Each batch reads the stored per-sender aggregates only for the days it affects.
    """
    job = f"stream_activity_{grain.name}"
    updater = ActivityUpdater(store, grain, job)

    def process_batch(legs: DataFrame, batch: int) -> None:
        _update_activity(updater, inputs, legs, batch)

    events = union_feeds(inputs, LEDGER_TABLES)
    history = StreamHistory(inputs, store, job)
    return start_foreach_batch(
        events, process_batch, store, job, every, history.new_legs, read_once=True
    )


def _refresh_leaderboards(store: Store) -> None:
    """Rebuild the leaderboards whose 24-hour windows overlap days changed since the last refresh."""
    activity_table = store.activity(HOURLY)
    leaderboards = store.leaderboards
    if changed_days := activity_table.partitions(
        written_after=leaderboards.state().get("write_id", 0)
    ):
        affected_days = changed_days | {day + 1 for day in changed_days}
        activity = activity_table.read_partitions(
            affected_days | {day - 1 for day in affected_days}
        )
        ranked = sliding_leaderboards(
            activity, activity.where(col("day").isin(*affected_days))
        )
        state = {"write_id": activity_table.pointer.current().write_id}
        leaderboards.replace_partitions(
            ranked.withColumn("day", period_day("period", HOURLY)), state
        )


def start_top_agents(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly activity and, for each hour, the top agents over the trailing 24 hours."""
    job = "stream_top_agents"
    updater = ActivityUpdater(store, HOURLY, job)

    def process_batch(legs: DataFrame, batch: int) -> None:
        _update_activity(updater, inputs, legs, batch)
        _refresh_leaderboards(store)

    events = union_feeds(inputs, LEDGER_TABLES)
    history = StreamHistory(inputs, store, job)
    return start_foreach_batch(
        events, process_batch, store, job, every, history.new_legs, read_once=True
    )
