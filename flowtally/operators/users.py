"""Exact user counts for agents. A user is the sender of a call.

User windows are partitioned by agent and user, with one row per day or week, so partitions stay
small even for the busiest agents and senders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sum, usd_sums
from flowtally.functions.periods import DAILY, DAYS_PER_WEEK, WEEKLY, Grain, period_of
from flowtally.operators.ordering import descending_order, top_k_per_group
from flowtally.operators.valuation import CurrentPricing, HistoricPricing
from flowtally.sources.scratch import scratch_table

_AGENT_USER_WINDOW = "PARTITION BY address, trigger_address"


def count_user_calls(calls: DataFrame, grain: Grain = DAILY) -> DataFrame:
    """Count `calls` per period, agent and user."""
    keys = named(period=period_of("event_time", grain), address="aa_address")
    return calls.groupBy(*keys, "trigger_address").agg(*named(calls="count(*)"))


def unique_users(calls: DataFrame) -> DataFrame:
    """Count calls and distinct users at four `level`s: 'agent_day', 'agent', 'day' and 'all'."""
    level_expr = (
        "element_at(array('agent_day', 'agent', 'day'), int(grouping_id()) + 1)"
    )
    count_aggs = named(
        calls="coalesce(sum(calls), 0)", users="count(DISTINCT trigger_address)"
    )
    daily_calls = count_user_calls(calls)
    subtotals = daily_calls.groupingSets(
        [["address", "period"], ["address"], ["period"]], "address", "period"
    ).agg(*named(level=level_expr), *count_aggs)
    # Aggregate separately, because a fourth grouping set would produce no row for empty input.
    grand_total = daily_calls.agg(*named(level="'all'"), *count_aggs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "address", "period", "calls", "users"
    )


def rolling_active_users(
    calls: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count daily and trailing `window_days` distinct users per agent, on each day it was called.

    A user adds 1 to a window's count on their first visit or after a gap longer than the window,
    and subtracts 1 when their latest visit expires. A running sum of these deltas avoids exploding
    each visit into every day it covers.
    """
    gaps = count_user_calls(calls).selectExpr(
        "address",
        "period",
        f"period - lag(period) OVER ({_AGENT_USER_WINDOW} ORDER BY period) AS since_last",
        f"lead(period) OVER ({_AGENT_USER_WINDOW} ORDER BY period) - period AS until_next",
    )
    # Offset 0 is the visit itself; any other offset marks its expiry from the window of that size.
    events = gaps.selectExpr("*", f"explode(array{(0, *window_days)}) AS offset").where(
        "until_next IS NULL OR until_next > offset"
    )
    delta_aggs = {
        f"change_{days}": f"""count_if(offset = 0 AND (since_last IS NULL OR since_last > {days}))
                              - count_if(offset = {days})"""
        for days in window_days
    }
    cumulative_window = (
        "OVER (PARTITION BY address ORDER BY period ROWS UNBOUNDED PRECEDING)"
    )
    return (
        events.groupBy("address", *named(period="period + offset"))
        .agg(*named(users_1d="count_if(offset = 0)", **delta_aggs))
        .selectExpr(
            "address",
            "period",
            "users_1d",
            *(
                f"sum(change_{days}) {cumulative_window} AS users_{days}d"
                for days in window_days
            ),
        )
        .where("users_1d > 0")
    )


def user_retention(calls: DataFrame) -> DataFrame:
    """Compute weekly retention per agent, with cohorts based on each user's first active week."""
    return (
        count_user_calls(calls, WEEKLY)
        .selectExpr(
            "address", "period", f"min(period) OVER ({_AGENT_USER_WINDOW}) AS cohort"
        )
        .groupBy("address", "cohort", "period")
        .agg(*named(active_users="count(*)"))
        .selectExpr(
            "address",
            "date_from_unix_date(cohort) AS cohort_week",
            f"(period - cohort) div {DAYS_PER_WEEK} AS weeks_later",
            # Every user is active in their first week, so the maximum equals the cohort size.
            "max(active_users) OVER (PARTITION BY address, cohort) AS cohort_size",
            "active_users",
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def user_profit_loss(
    legs: DataFrame, agents: DataFrame, pricing: HistoricPricing
) -> DataFrame:
    """Sum the USD each user paid to and received from agents, pricing each leg at its event time.

    A user is the sender of an inflow or the payee of an outflow, excluding any `address` in
    `agents`. Unpriced legs are counted but add no value. A deposit counts as a loss until repaid.
    """
    user_expr = "if(direction = 'in', trigger_address, payee) AS user_address"
    user_legs = scratch_table(
        legs.selectExpr(
            user_expr, "address", "direction", "event_time", "asset", "amount"
        )
    )
    paid_expr, received_expr = (
        f"coalesce(if(direction = '{d}', usd_amount, 0), 0)" for d in ("in", "out")
    )
    return (
        pricing.expecting(user_legs)
        .value_at_event_time(user_legs, "amount")
        .groupBy("user_address")
        .agg(
            *named(
                usd_paid=usd_sum(paid_expr),
                usd_received=usd_sum(received_expr),
                usd_net=usd_sum(received_expr, minus=paid_expr),
                legs="count(*)",
                unpriced_legs="count_if(usd_amount IS NULL)",
                agents="count(DISTINCT address)",
            )
        )
        .join(agents.selectExpr("address AS user_address"), "user_address", "left_anti")
    )


def top_users(
    inflows: DataFrame, pricing: CurrentPricing, limit: int = 10
) -> DataFrame:
    """Return each agent's top senders by the USD value of their inflow legs."""
    per_asset = inflows.groupBy("address", "trigger_address", "asset").agg(
        *named(amount_in="sum(amount)", legs="count(*)")
    )
    per_sender = (
        pricing.value(per_asset, ["amount_in"])
        .groupBy("address", "trigger_address")
        .agg(*usd_sums("usd_amount_in"), *sums("legs"))
    )
    order = descending_order("usd_amount_in", "trigger_address")
    return top_k_per_group(per_sender, ["address"], order, limit).select(
        "address", "position", "trigger_address", "usd_amount_in", "legs"
    )
