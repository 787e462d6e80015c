"""Time series and leaderboards over the activity and snapshot tables.

The inputs can be stored tables or rollup output. In every report:

- `asset` is `ALL`, None for the native coin, or a token's id or symbol. Aggregates include raw
  amounts and `decimals` only for a single asset, since amounts of different assets cannot be added.
- `num_users` is a plain sum that counts a user once per period, agent and asset. See the `users`
  module for distinct counts.
- Leaderboard periods default to the last complete period before `now`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from flowtally.functions.columns import named, sums
from flowtally.functions.money import usd_sum, usd_sums
from flowtally.functions.periods import HOURLY, Grain, relative_period
from flowtally.operators.activity import (
    AMOUNTS,
    COUNTERS,
    ACTIVITY_KEY,
    MEASURES,
    USD_AMOUNTS,
)
from flowtally.operators.catalog import (
    ALL,
    AssetSelector,
    enrich_with_metadata,
    resolve_asset,
)
from flowtally.operators.filters import (
    filter_by_period,
    filter_by_address,
    filter_by_asset,
    filter_period_range,
    filter_positive_usd_balance,
    filter_positive_usd_flow,
)
from flowtally.operators.joins import union_all
from flowtally.operators.ordering import (
    descending_order,
    rank_all,
    top_k,
    top_k_per_group,
)

# Supported ranking metrics, and the default and maximum leaderboard row limits.
ACTIVITY_METRICS = ("usd_amount_in", "usd_amount_out", "triggers_count", "num_users")
COMBINED_METRICS = (*ACTIVITY_METRICS, "usd_balance")
DEFAULT_LIMIT = 50
MAX_LIMIT = 1000


def resolve_row_limit(limit: int | None) -> int:
    """Return `limit` capped at `MAX_LIMIT`, or `DEFAULT_LIMIT` if it is None or 0."""
    if limit is not None and (not isinstance(limit, int) or limit < 0):
        raise ValueError(f"limit must be a whole number of 0 or more, got {limit!r}")
    return min(limit or DEFAULT_LIMIT, MAX_LIMIT)


def _validate_metric(metric: str, allowed: Sequence[str]) -> None:
    if metric not in allowed:
        raise ValueError(f"metric must be one of {', '.join(allowed)}, got {metric!r}")


def _period_or_previous(period: int | None, grain: Grain, now: datetime | None) -> int:
    return relative_period(now, grain, -1) if period is None else period


def _filter_report_range(
    activity: DataFrame,
    start: int | None,
    end: int | None,
    grain: Grain,
    now: datetime | None,
) -> DataFrame:
    start_period = _period_or_previous(start, grain, now)
    end_period = _period_or_previous(end, grain, now)
    return filter_period_range(activity, start_period, end_period, grain)


def _build_series(
    facts: DataFrame, metadata: DataFrame, asset: AssetSelector, measures: Sequence[str]
) -> DataFrame:
    if asset is not ALL:
        facts = filter_by_asset(facts, resolve_asset(asset, metadata).id)
    return enrich_with_metadata(
        facts.select(*ACTIVITY_KEY, *measures), metadata
    ).orderBy("period", "asset")


def sum_measures(
    facts: DataFrame,
    keys: Sequence[str],
    metadata: DataFrame,
    asset: AssetSelector,
    amounts: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Sum USD values and counters by `keys`, adding raw amounts and decimals for a single asset."""
    common_aggs = [
        *usd_sums(*(f"usd_{amount}" for amount in amounts)),
        *sums(*counters),
    ]
    if asset is ALL:
        return facts.groupBy(*keys).agg(*common_aggs)
    resolved_asset = resolve_asset(asset, metadata)
    totals = (
        filter_by_asset(facts, resolved_asset.id)
        .groupBy(*keys)
        .agg(*sums(*amounts), *common_aggs)
    )
    return totals.withColumn("decimals", lit(resolved_asset.decimals).cast("int"))


def address_activity(
    activity: DataFrame,
    metadata: DataFrame,
    *,
    address: str | None,
    start: int,
    end: int,
    grain: Grain = HOURLY,
    asset: AssetSelector = ALL,
) -> DataFrame:
    """Return one agent's activity per period and asset, oldest first."""
    filtered = filter_by_address(
        filter_period_range(activity, start, end, grain), address
    )
    return _build_series(filtered, metadata, asset, MEASURES)


def address_tvl(
    snapshots: DataFrame,
    metadata: DataFrame,
    *,
    address: str | None,
    start: int,
    end: int,
    asset: AssetSelector = ALL,
) -> DataFrame:
    """Return one agent's balances per hour and asset, oldest first."""
    filtered = filter_by_address(filter_period_range(snapshots, start, end), address)
    return _build_series(filtered, metadata, asset, ["balance", "usd_balance"])


def total_tvl(
    snapshots: DataFrame,
    metadata: DataFrame,
    *,
    start: int,
    end: int,
    asset: AssetSelector = ALL,
) -> DataFrame:
    """Return the hourly total value locked (TVL) across all agents."""
    filtered = filter_period_range(snapshots, start, end)
    return sum_measures(filtered, ["period"], metadata, asset, ["balance"]).orderBy(
        "period"
    )


def total_activity(
    activity: DataFrame,
    metadata: DataFrame,
    *,
    start: int,
    end: int,
    grain: Grain = HOURLY,
    asset: AssetSelector = ALL,
) -> DataFrame:
    """Aggregate activity across all agents by period."""
    filtered = filter_period_range(activity, start, end, grain)
    return sum_measures(
        filtered, ["period"], metadata, asset, AMOUNTS, COUNTERS
    ).orderBy("period")


def top_agents(
    activity: DataFrame,
    metadata: DataFrame,
    *,
    metric: str,
    start: int | None = None,
    end: int | None = None,
    grain: Grain = HOURLY,
    asset: AssetSelector = ALL,
    limit: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top agents by one activity metric over a range of periods."""
    _validate_metric(metric, ACTIVITY_METRICS)
    filtered = _filter_report_range(activity, start, end, grain, now)
    totals = sum_measures(filtered, ["address"], metadata, asset, AMOUNTS, COUNTERS)
    return top_k(totals, descending_order(metric, "address"), resolve_row_limit(limit))


def top_agents_by_each_metric(
    activity: DataFrame,
    metadata: DataFrame,
    *,
    start: int | None = None,
    end: int | None = None,
    grain: Grain = HOURLY,
    asset: AssetSelector = ALL,
    limit: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Compute `top_agents` for all four metrics in one pass, labeled by a `metric` column."""
    filtered = _filter_report_range(activity, start, end, grain, now)
    totals = sum_measures(filtered, ["address"], metadata, asset, AMOUNTS, COUNTERS)
    map_args = ", ".join(f"'{metric}', double({metric})" for metric in ACTIVITY_METRICS)
    unpivoted = totals.selectExpr("*", f"explode(map({map_args})) AS (metric, score)")
    ranked = top_k_per_group(
        unpivoted,
        ["metric"],
        descending_order("score", "address"),
        resolve_row_limit(limit),
    )
    return ranked.select("metric", "position", *totals.columns)


def top_agents_by_tvl(
    snapshots: DataFrame,
    metadata: DataFrame,
    *,
    period: int | None = None,
    asset: AssetSelector = ALL,
    now: datetime | None = None,
) -> DataFrame:
    """Rank all agents with holdings at the given hour by USD value, even for a single asset."""
    filtered = filter_by_period(snapshots, _period_or_previous(period, HOURLY, now))
    totals = sum_measures(filtered, ["period", "address"], metadata, asset, ["balance"])
    return rank_all(totals, descending_order("usd_balance", "address"))


def combine(activity: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate activity and TVL per agent, filling missing measures with 0."""
    flows = activity.select("address", *USD_AMOUNTS, *COUNTERS)
    holdings = snapshots.select("address", "usd_balance")
    return (
        union_all(flows, holdings)
        .fillna(0)
        .groupBy("address")
        .agg(*usd_sums(*USD_AMOUNTS), *sums(*COUNTERS), *usd_sums("usd_balance"))
    )


def top_agents_combined(
    activity: DataFrame,
    snapshots: DataFrame,
    *,
    metric: str,
    start: int | None = None,
    end: int | None = None,
    grain: Grain = HOURLY,
    period: int | None = None,
    limit: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Rank agents by `metric`, combining activity over a range with TVL at the hour `period`.

    Only rows with a positive USD value are summed, so unpriced flows do not contribute to the
    counters. Ties at 0 are broken by TVL, or by inflow when the metric is TVL. Without a limit,
    every agent is ranked.
    """
    _validate_metric(metric, COMBINED_METRICS)
    totals = combine(
        filter_positive_usd_flow(
            _filter_report_range(activity, start, end, grain, now)
        ),
        filter_positive_usd_balance(
            filter_by_period(snapshots, _period_or_previous(period, HOURLY, now))
        ),
    )
    tiebreaker = "usd_amount_in" if metric == "usd_balance" else "usd_balance"
    order = [desc(metric), expr(f"if({metric} = 0, {tiebreaker}, 0)").desc(), "address"]
    if limit in (None, 0):
        return rank_all(totals, order)
    return top_k(totals, order, resolve_row_limit(limit))


def asset_totals(facts: DataFrame, metadata: DataFrame, amount_col: str) -> DataFrame:
    """Sum `amount_col` and its USD value per period and asset, and add decimals and symbol."""
    aggs = {
        f"total_{amount_col}": f"sum({amount_col})",
        f"total_usd_{amount_col}": usd_sum(f"usd_{amount_col}"),
    }
    return enrich_with_metadata(
        facts.groupBy("period", "asset").agg(*named(**aggs)), metadata
    )


def _top_assets(
    facts: DataFrame, metadata: DataFrame, amount_col: str, limit: int | None
) -> DataFrame:
    order = descending_order(f"total_usd_{amount_col}", "asset")
    return top_k(
        asset_totals(facts, metadata, amount_col), order, resolve_row_limit(limit)
    )


def top_assets_by_tvl(
    snapshots: DataFrame,
    metadata: DataFrame,
    *,
    period: int | None = None,
    limit: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top assets by USD value locked in agents at the given hour."""
    filtered = filter_by_period(snapshots, _period_or_previous(period, HOURLY, now))
    return _top_assets(filtered, metadata, "balance", limit)


def top_assets_by_inflow(
    activity: DataFrame,
    metadata: DataFrame,
    *,
    period: int | None = None,
    limit: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the top assets by USD inflow to agents in one hour. `activity` must be hourly."""
    filtered = filter_by_period(activity, _period_or_previous(period, HOURLY, now))
    return _top_assets(filtered, metadata, "amount_in", limit)
