"""Publish finalized activity as an append-only feed, for consumers that cannot handle updates.

A period is published once the maximum event time is at least `delay` past its end. Spark's built-in
watermarks would silently drop legs that arrive after that, so the watermark is stored in the
table's state and late legs are written to a separate table.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.periods import DAILY, Grain, period_of
from flowtally.jobs.activity import (
    with_storage_columns,
    build_batch_tallies,
    aggregate_sender_tallies,
)
from flowtally.operators.activity import merge_flows, value_activity
from flowtally.operators.filters import filter_period_range
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.inputs import Inputs
from flowtally.sources.store import Store
from flowtally.sources.tables import Table
from flowtally.streaming.runner import start_foreach_batch

_MIN_PERIOD = -(2**40)


def _build_period_state(tallies: Table, max_period: int) -> dict[str, int]:
    """Return the state to save with a batch: the latest period seen and where new periods start."""
    prev_max = tallies.state().get("newest") if tallies.is_written() else _MIN_PERIOD
    return (
        {}
        if prev_max is None
        else {"newest": max(prev_max, max_period), "fresh_from": prev_max + 1}
    )


def _process_batch(
    inputs: Inputs,
    store: Store,
    grain: Grain,
    delay: timedelta,
    legs: DataFrame,
    batch: int,
) -> None:
    output_table = store.activity_windows(grain)
    tallies = store.window_tallies(grain)
    state = output_table.state()
    if state.get("batch") == batch:
        return
    pricing = CurrentPricing.read(inputs)
    prev_open_from = state.get("open_from", _MIN_PERIOD)
    watermark = f"max(event_time) - INTERVAL {delay // timedelta(seconds=1)} SECONDS"
    is_late = period_of("event_time", grain) < prev_open_from
    period_columns = [
        period_of(time_expr, grain) for time_expr in (watermark, "max(event_time)")
    ]
    open_from, max_period, late_count = legs.agg(
        *period_columns, count_if(is_late)
    ).first()
    if open_from is None:
        return
    if late_count:
        late_legs = legs.where(is_late).withColumn(
            "day", period_of("event_time", DAILY)
        )
        store.late_legs(grain).append_batch(late_legs, batch)
    on_time_tallies = build_batch_tallies(legs.where(~is_late), grain, batch)
    tallies.append_batch(
        on_time_tallies, batch, **_build_period_state(tallies, max_period)
    )

    if open_from > prev_open_from:
        closed_tallies = filter_period_range(
            tallies.read(), prev_open_from, open_from - 1, grain
        )
        rollup = merge_flows(
            aggregate_sender_tallies(closed_tallies, tallies.state().get("fresh_from"))
        )
        activity = with_storage_columns(
            value_activity(rollup, pricing.expecting(closed_tallies), grain), grain
        )
        output_table.append_batch(activity, batch, open_from=open_from)


def start_activity_windows(
    inputs: Inputs,
    store: Store,
    grain: Grain,
    delay: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Stream the stored legs, routing each to one `activity_windows` row or to `late_legs`."""
    process_batch = partial(_process_batch, inputs, store, grain, delay)
    return start_foreach_batch(
        store.flow_legs.stream(), process_batch, store, f"windows_{grain.name}", every
    )
