"""Activity rollups: inflows, outflows, triggers, bounces and users per period, agent and asset.

Three rules hold at every grain:

- Counters count legs, not responses: a trigger that pays the agent twice counts twice.
- A row's counters cover its inflows, or its outflows if it has no inflow at all.
- The latest period with flows is still open, and is excluded until a later one has flows.

Counters are therefore not additive across grains. *Sender tallies*, the partial aggregates per
period, agent, asset and sender, are additive. Every rollup is built from them, which also reduces
skew by splitting a busy agent by sender, and counts distinct users without collecting them.
"""

import sys
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from flowtally.functions.columns import named, sums
from flowtally.functions.periods import (
    DAILY,
    HOURLY,
    Grain,
    closing_hour,
    period_day,
    period_of,
    period_start,
)
from flowtally.operators.catalog import ALL, AssetSelector
from flowtally.operators.filters import filter_by_asset
from flowtally.operators.flows import flow_legs, ledger_calls, legs_in_one_pass
from flowtally.operators.valuation import HOT_ASSETS_EXPR, Pricing
from flowtally.sources.ledger import MAX_EPOCH_SECONDS, Ledger
from flowtally.sources.scratch import materialize_with

ACTIVITY_KEY = ("period", "address", "asset")
AMOUNTS = ("amount_in", "amount_out")
USD_AMOUNTS = ("usd_amount_in", "usd_amount_out")
COUNTERS = ("triggers_count", "bounced_count", "num_users")
MEASURES = (*AMOUNTS, *USD_AMOUNTS, *COUNTERS)

_AMOUNT_SUMS = {
    "amount_in": "sum(if(direction = 'in', amount, 0))",
    "amount_out": "sum(if(direction = 'out', amount, 0))",
}
PARTIAL_AGG_EXPRS = {
    **_AMOUNT_SUMS,
    "legs_in": "count_if(direction = 'in')",
    "legs_out": "count_if(direction = 'out')",
    "bounced_in": "sum(if(direction = 'in', bounced, 0))",
    "bounced_out": "sum(if(direction = 'out', bounced, 0))",
}

_RECENT_UNITS_LIMIT = 1000


def _with_period(legs: DataFrame, grain: Grain) -> DataFrame:
    return legs.withColumn("period", period_of("event_time", grain))


def flow_stats(legs: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate inflows and outflows separately. Users are trigger senders in both directions."""
    return (
        _with_period(legs, grain)
        .groupBy(*ACTIVITY_KEY, "direction")
        .agg(
            *named(
                amount="sum(amount)",
                triggers_count="count(*)",
                bounced_count="sum(bounced)",
                num_users="count(DISTINCT trigger_address)",
                last_response_id="max(aa_response_id)",
            )
        )
    )


def flow_amounts(legs: DataFrame, grain: Grain, *extra_keys: str) -> DataFrame:
    """Aggregate only a rollup's amounts, which need one less shuffle than its counters."""
    return (
        _with_period(legs, grain)
        .groupBy(*ACTIVITY_KEY, *extra_keys)
        .agg(*named(**_AMOUNT_SUMS))
    )


def partial_aggregates() -> list[Column]:
    """Return the expressions that aggregate a sender's legs into a tally."""
    return named(**PARTIAL_AGG_EXPRS)


def activity_aggregates() -> list[Column]:
    """Return the expressions that aggregate tallies, one per sender, into amounts and counters."""
    has_inflow = "sum(legs_in) > 0"
    return sums(*AMOUNTS) + named(
        triggers_count=f"if({has_inflow}, sum(legs_in), sum(legs_out))",
        bounced_count=f"if({has_inflow}, sum(bounced_in), sum(bounced_out))",
        num_users=f"if({has_inflow}, count_if(legs_in > 0), count(*))",
    )


def sender_tallies(legs: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate amounts, legs and bounces in each direction per period, agent, asset and sender."""
    return (
        _with_period(legs, grain)
        .groupBy(*ACTIVITY_KEY, "trigger_address")
        .agg(*partial_aggregates())
    )


def add_up_tallies(tallies: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge tallies from several batches or finer periods into one per sender."""
    return tallies.groupBy(*ACTIVITY_KEY, "trigger_address").agg(
        *sums(*PARTIAL_AGG_EXPRS), *aggregates
    )


def merge_flows(tallies: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge both directions into one row per period, agent and asset, with any extra aggregates."""
    return tallies.groupBy(*ACTIVITY_KEY).agg(*activity_aggregates(), *aggregates)


def filter_before_period(df: DataFrame, period: int | None) -> DataFrame:
    """Return the rows before the open `period`, or no rows if no period has opened yet."""
    return df.where("false" if period is None else f"period < {period:d}")


def open_period(ledger: Ledger, grain: Grain) -> int | None:
    """Find the latest period with flows, usually without shuffling the ledger.

    If any of the most recent units triggered a payment, older units are irrelevant, and the recent
    ones are few enough to broadcast. Otherwise this falls back to a full ledger scan.
    """

    def get_latest_rows(df: DataFrame, time_col: str) -> DataFrame:
        return df.orderBy(desc(time_col)).limit(_RECENT_UNITS_LIMIT)

    def get_max_period(legs: DataFrame) -> int | None:
        return legs.agg(F.max(period_of("event_time", grain))).first()[0]

    recent = replace(
        ledger, units=get_latest_rows(ledger.units, "timestamp"), narrowed="units"
    )
    calls = ledger_calls(recent, broadcast)
    period = get_max_period(
        legs_in_one_pass(
            get_latest_rows(calls, "event_time"), ledger.outputs, broadcast
        )
    )
    return get_max_period(flow_legs(ledger)) if period is None else period


def value_activity(rollup: DataFrame, pricing: Pricing, grain: Grain) -> DataFrame:
    """Add the period start time and USD values as of the period close to rollup rows."""
    valued = pricing.value(rollup, AMOUNTS, closing_hour("period", grain))
    measures = [name for name in MEASURES if name in valued.columns]
    return valued.withColumn(
        "period_start_date", period_start("period", grain)
    ).selectExpr("period", "period_start_date", "address", "asset", *measures)


def value_closed_periods(
    rollup: DataFrame, pricing: Pricing, grain: Grain
) -> DataFrame:
    """Value a rollup in USD, excluding its latest period.

    The rollup is materialized once; the same pass finds the latest period and the hot assets.
    """
    rollup, metrics = materialize_with(
        rollup, newest="max(period)", hot=HOT_ASSETS_EXPR
    )
    closed = filter_before_period(rollup, metrics["newest"])
    return value_activity(closed, pricing.setting_apart(metrics["hot"]), grain)


def activity_rollup(ledger: Ledger, pricing: Pricing, grain: Grain) -> DataFrame:
    """Build the full activity table of a ledger at the given grain."""
    return value_closed_periods(
        merge_flows(sender_tallies(flow_legs(ledger), grain)), pricing, grain
    )


def volume_rollup(ledger: Ledger, pricing: Pricing, grain: Grain) -> DataFrame:
    """Build `activity_rollup` without the counters, for analyses that only need amounts."""
    return value_closed_periods(flow_amounts(flow_legs(ledger), grain), pricing, grain)


def activity_view(
    ledger: Ledger,
    pricing: Pricing,
    grain: Grain,
    start: int = 0,
    end: int = sys.maxsize,
    address: str | None = None,
    asset: AssetSelector = ALL,
) -> DataFrame:
    """Return `activity_rollup` for periods `start` to `end`, optionally for one agent or asset id.

    Filters are pushed down before the joins. The ledger's last hour, found from the Parquet
    footers, is included in the same pass, and its flows show which periods are closed. The open
    period is looked up separately only if that is inconclusive, such as for an idle agent.
    """
    since = start * grain.unit_seconds
    until = (end + grain.length) * grain.unit_seconds
    max_ts = ledger.newest_time()
    last_hour = (
        MAX_EPOCH_SECONDS
        if max_ts is None
        else max(until, max_ts - HOURLY.unit_seconds)
    )
    subset = ledger.within((since, until), (last_hour, MAX_EPOCH_SECONDS))
    if address is not None:
        subset = subset.with_responses(
            subset.responses.where(col("aa_address") == address)
        )
    if asset is not ALL:
        subset = replace(subset, outputs=filter_by_asset(subset.outputs, asset))
    rollup, metrics = materialize_with(
        merge_flows(sender_tallies(flow_legs(subset), grain)), last="max(period)"
    )
    max_period = metrics["last"]
    is_complete = address is None and asset is ALL and last_hour <= until
    if max_period is not None and max_period <= end and not is_complete:
        max_period = open_period(
            ledger.within((max_period * grain.unit_seconds, MAX_EPOCH_SECONDS)), grain
        )
    closed = filter_before_period(rollup, max_period).where(
        f"period <= {min(end, sys.maxsize):d}"
    )
    return value_activity(closed, pricing.expecting(closed), grain)


def hourly_and_daily(ledger: Ledger, pricing: Pricing) -> tuple[DataFrame, DataFrame]:
    """Build the hourly and daily activity tables in a single pass over the ledger."""
    tallies = sender_tallies(flow_legs(ledger), HOURLY)
    by_hour, metrics = materialize_with(
        tallies, hour="max(period)", hot=HOT_ASSETS_EXPR
    )
    by_day = add_up_tallies(by_hour.withColumn("period", period_day("period", HOURLY)))
    open_hour = metrics["hour"] or 0
    pricing = pricing.setting_apart(metrics["hot"])
    hourly = filter_before_period(merge_flows(by_hour), open_hour)
    daily = filter_before_period(merge_flows(by_day), HOURLY.day_of(open_hour))
    return value_activity(hourly, pricing, HOURLY), value_activity(
        daily, pricing, DAILY
    )
