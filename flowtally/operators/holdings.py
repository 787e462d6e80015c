"""Analyses of agent holdings: total value locked (TVL) and asset concentration."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from flowtally.functions.columns import named
from flowtally.functions.money import usd, usd_sum, usd_sums
from flowtally.operators.balances import drop_self_issued, value_balances
from flowtally.operators.joins import hot_keys, lookup
from flowtally.operators.ordering import with_running_aggregate
from flowtally.operators.valuation import CurrentPricing, HistoricPricing
from flowtally.sources.scratch import materialize


def _snapshot_hours(snapshots: DataFrame) -> DataFrame:
    """Return each distinct snapshot hour with the previous and next snapshot hours.

    At one row per hour of history, this is safe to sort in one task and to broadcast.
    """
    return (
        snapshots.select("period")
        .distinct()
        .selectExpr(
            "period",
            "lag(period) OVER (ORDER BY period) AS previous_period",
            "lead(period) OVER (ORDER BY period) AS next_period",
        )
    )


def tvl_coverage(
    balances: DataFrame, definitions: DataFrame, pricing: CurrentPricing
) -> DataFrame:
    """Aggregate holdings by asset and TVL status: 'counted', 'unpriced' or 'self_issued'."""
    status_expr = """CASE WHEN self_issued THEN 'self_issued'
                     WHEN usd_balance IS NULL THEN 'unpriced' ELSE 'counted' END"""
    return (
        value_balances(balances, definitions, pricing)
        .groupBy("asset", *named(status=status_expr))
        .agg(
            *named(
                holdings="count(*)",
                total_balance="sum(balance)",
                total_usd_balance=usd_sum("usd_balance"),
            )
        )
    )


def agent_tvl_gap_filled(snapshots: DataFrame) -> DataFrame:
    """Return each agent's hourly TVL, forward-filling hours that have no snapshot."""
    totals = materialize(
        snapshots.groupBy("period", "address").agg(*usd_sums("usd_balance"))
    )
    period_mapping = _snapshot_hours(totals).selectExpr(
        "period AS source_period",
        "explode(sequence(period, coalesce(next_period - 1, period))) AS period",
    )
    return (
        totals.withColumnRenamed("period", "source_period")
        .join(broadcast(period_mapping), "source_period")
        .selectExpr(
            "period",
            "address",
            "source_period",
            "usd_balance",
            "period > source_period AS carried",
        )
    )


def tvl_change_attribution(holdings: DataFrame, pricing: HistoricPricing) -> DataFrame:
    """Split each agent's TVL change between consecutive snapshots into price and holding effects.

    `price_effect` is the change from revaluing old balances at new prices, and `holding_effect` is
    the remainder. Only assets with a price at both hours are included.

    A holding is the closing balance of one interval and the opening balance of the next.
    It is valued for both in one pass, which avoids a self-join of the snapshots.
    """
    holdings = materialize(holdings)
    hours = broadcast(materialize(_snapshot_hours(holdings)))
    with_periods = holdings.join(hours, "period")
    price_keys = with_periods.selectExpr(
        "asset", "stack(3, previous_period, period, next_period) AS rate_hour"
    )
    prices = pricing.prices_at(price_keys.where("rate_hour IS NOT NULL")).selectExpr(
        "asset",
        "rate_hour AS period",
        "lag(unit_price) OVER (PARTITION BY asset ORDER BY rate_hour) AS previous_price",
        "unit_price AS price",
        "lead(unit_price) OVER (PARTITION BY asset ORDER BY rate_hour) AS next_price",
    )
    priced = lookup(
        with_periods,
        materialize(prices),
        "asset",
        "period",
        hot=hot_keys(holdings, "asset"),
    )
    interval_balances = priced.selectExpr(
        "address",
        """stack(2, period, previous_period, 0L, balance, previous_price, price,
                    next_period, period, balance, 0L, price, next_price)
           AS (period, previous_period, old_balance, new_balance, old_price, new_price)""",
    )
    return (
        interval_balances.where("old_price IS NOT NULL AND new_price IS NOT NULL")
        .withColumns(
            {
                "before": usd("old_balance", "old_price"),
                "repriced": usd("old_balance", "new_price"),
                "after": usd("new_balance", "new_price"),
            }
        )
        .groupBy("period", "previous_period", "address")
        .agg(
            *named(
                usd_before=usd_sum("before"),
                usd_after=usd_sum("after"),
                price_effect=usd_sum("repriced", minus="before"),
                holding_effect=usd_sum("after", minus="repriced"),
            )
        )
    )


def asset_concentration(balances: DataFrame, definitions: DataFrame) -> DataFrame:
    """Measure how concentrated each asset's positive locked holdings are among agents.

    `concentration` is the sum of squared shares (the Herfindahl index), and `majority_holders`
    is the minimum number of agents that together hold more than half.
    """
    holdings = drop_self_issued(balances.where("balance > 0"), definitions)
    totals = holdings.groupBy("asset").agg(*named(total_balance="sum(balance)"))
    balance_desc = [desc("balance"), "address"]
    cumulative = with_running_aggregate(
        holdings, "so_far", "sum", "balance", order=balance_desc, within=["asset"]
    )
    return (
        lookup(cumulative, totals, "asset", hot=hot_keys(balances, "asset"))
        .selectExpr(
            "*", "balance / total_balance AS share", "so_far - balance AS ahead"
        )
        .groupBy("asset")
        .agg(
            *named(
                holders="count(*)",
                total_balance="max(total_balance)",
                top_holder="max(if(ahead = 0, address, NULL))",
                top_share="max(share)",
                concentration="sum(share * share)",
                majority_holders="count_if(ahead <= total_balance - ahead)",
            )
        )
    )
