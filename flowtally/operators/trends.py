"""Trends in agent volume over time.

Per-agent windows run on rows already aggregated by period, so partition size is bounded by the
length of history rather than by the agent's activity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sum, usd_sums
from flowtally.functions.periods import (
    DAILY,
    DAYS_PER_WEEK,
    HOURLY,
    HOURS_PER_DAY,
    period_of,
)
from flowtally.operators.activity import ACTIVITY_KEY, flow_amounts
from flowtally.operators.flows import with_is_agent
from flowtally.operators.joins import shuffle_partitions
from flowtally.operators.ordering import (
    descending_order,
    top_k_per_group,
    with_running_aggregate,
)
from flowtally.operators.reports import DEFAULT_LIMIT
from flowtally.operators.valuation import CurrentPricing
from flowtally.sources.scratch import materialize

_HOURS_PER_WEEK = HOURS_PER_DAY * DAYS_PER_WEEK


def agent_net_positions(legs: DataFrame) -> DataFrame:
    """Compute cumulative net inflow and `drawdown` from its peak per agent, asset and hour.

    This tracks holdings from before the first snapshot, offset by an unknown starting balance.
    """
    cumulative_window = (
        "OVER (PARTITION BY address, asset ORDER BY period ROWS UNBOUNDED PRECEDING)"
    )
    return (
        flow_amounts(legs, HOURLY)
        .selectExpr(*ACTIVITY_KEY, "amount_in - amount_out AS net_amount")
        .selectExpr("*", f"sum(net_amount) {cumulative_window} AS running_net")
        .selectExpr(
            "*",
            f"greatest(max(running_net) {cumulative_window}, 0) - running_net AS drawdown",
        )
    )


def leaderboard_history(
    daily_activity: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each day's top agents by USD inflow, with market share and previous-day rank.

    All agents are ranked, because a new entrant's previous rank may be far beyond the limit.
    """
    inflows = daily_activity.groupBy("period", "address").agg(
        *usd_sums("usd_amount_in")
    )
    order = descending_order("usd_amount_in", "address")
    ranked = materialize(
        with_running_aggregate(
            inflows, "position", "sum", "1", order=order, within=["period"]
        )
    )
    # Small enough to broadcast: one row per day.
    daily_totals = ranked.groupBy("period").agg(*named(market=usd_sum("usd_amount_in")))
    previous_ranks = ranked.selectExpr(
        "period + 1 AS period", "address", "position AS previous_position"
    )
    return (
        ranked.where(f"position <= {limit:d}")
        .join(broadcast(daily_totals), "period")
        .join(previous_ranks, ["period", "address"], "left")
        .selectExpr(
            "period",
            "position",
            "address",
            "usd_amount_in",
            "try_divide(usd_amount_in, market) AS share",
            "previous_position",
        )
    )


def sliding_leaderboards(
    hourly_activity: DataFrame, hours: DataFrame, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the top agents by trailing 24-hour USD inflow for each `period` in `hours`.

    Rows are exploded into their sliding windows only after the shuffle by agent, and each
    leaderboard is truncated before the next shuffle, so the 24 copies never cross the network.
    """
    measures = [*usd_sums("usd_amount_in"), *sums("triggers_count")]
    hourly_totals = hourly_activity.groupBy("period", "address").agg(*measures)
    window_ends = expr(f"explode(sequence(period, period + {HOURS_PER_DAY - 1}))")
    # Small enough to broadcast: one row per hour.
    requested_periods = broadcast(hours.select("period").distinct())
    totals = (
        hourly_totals.repartition(
            shuffle_partitions(hourly_activity.sparkSession), "address"
        )
        .withColumn("period", window_ends)
        .join(requested_periods, "period", "left_semi")
        .groupBy("period", "address")
        .agg(*measures)
    )
    return top_k_per_group(
        totals, ["period"], descending_order("usd_amount_in", "address"), limit
    )


def outflow_spikes(hourly_activity: DataFrame, min_usd: int = 1000) -> DataFrame:
    """Flag possible drains: hours when an agent's outflow exceeds its preceding week's total.

    The first week of data is never flagged, since it lacks a full lookback window.
    """
    lookback_window = f"""OVER (PARTITION BY address ORDER BY period
                            RANGE BETWEEN {_HOURS_PER_WEEK} PRECEDING AND 1 PRECEDING)"""
    first_hour = hourly_activity.agg(F.min("period")).scalar()
    return (
        hourly_activity.where("usd_amount_out != 0")
        .groupBy("period", "address")
        .agg(*named(paid=usd_sum("usd_amount_out").cast("decimal(38, 2)")))
        .selectExpr("*", f"coalesce(sum(paid) {lookback_window}, 0) AS paid_before")
        .where(f"paid >= {min_usd:d} AND paid > paid_before")
        .where(col("period") >= first_hour + _HOURS_PER_WEEK)
        .selectExpr(
            "period",
            "address",
            "double(paid) AS usd_amount_out",
            "double(paid_before) AS usd_week_before",
        )
    )


def external_volume(
    legs: DataFrame, responses: DataFrame, pricing: CurrentPricing
) -> DataFrame:
    """Compute daily volume per asset, split by whether the counterparty is also an agent.

    A payment between agents counts as both an outflow and an inflow, which inflates gross totals.
    External volume includes only payments between agents and non-agents.
    """
    legs_with_counterparty = legs.selectExpr(
        "*", "if(direction = 'in', trigger_address, payee) AS party"
    )
    volumes = (
        with_is_agent(legs_with_counterparty, "party", responses)
        .groupBy(*named(period=period_of("event_time", DAILY)), "asset")
        .agg(
            *named(
                external_in="sum(if(direction = 'in' AND NOT is_agent, amount, 0))",
                internal_in="sum(if(direction = 'in' AND is_agent, amount, 0))",
                external_out="sum(if(direction = 'out' AND NOT is_agent, amount, 0))",
                internal_out="sum(if(direction = 'out' AND is_agent, amount, 0))",
            )
        )
    )
    return pricing.value(volumes, ["external_in", "external_out"])


def returned_volume(legs: DataFrame, pricing: CurrentPricing) -> DataFrame:
    """Compute how much of each agent's daily USD inflow was returned to its senders that day.

    Inflow counts as returned up to the amount the agent paid to the same address in the same asset.
    Round trips cost almost nothing, so a high `returned_share` may indicate wash trading to inflate
    a leaderboard rank. Refunds of bounced calls are also counted.
    """
    counterparty_expr = "if(direction = 'in', trigger_address, payee)"
    per_asset = (
        flow_amounts(
            legs.selectExpr("*", f"{counterparty_expr} AS party"), DAILY, "party"
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(*sums("amount_in"), *named(returned="sum(least(amount_in, amount_out))"))
        .where("amount_in > 0")
    )
    return (
        pricing.value(per_asset, ["amount_in", "returned"])
        .groupBy("period", "address")
        .agg(*usd_sums("usd_amount_in", "usd_returned"))
        .selectExpr("*", "try_divide(usd_returned, usd_amount_in) AS returned_share")
    )
